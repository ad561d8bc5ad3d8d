"""Exec commands grouped into templates with variable slots, such as `tail -n <*> /var/log/<*>/out.log`.

Numbers and hexadecimal ids are slots from the start, and a script's repeats of one line are shortened to
`<...>`. Other slots are learned: a word becomes one, wherever it occurs in its command, if enough commands
agree in everything else and differ only there. The program, the first word, never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    flatten,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from auditweir.functions.aggregates import first_and_last_seen
from auditweir.operators.execs import commands
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize

PLACEHOLDER = "<*>"

# Matches a hexadecimal ID, a standalone number or the number in a host name, but not the digits in `base64`.
_VARIABLE_PATTERN = r"(?<![\p{L}\d])(?:(?=[a-f]*+\d)[0-9a-f]{6,}+(?![\p{L}\d])|\d++(?:\.\d++)*+)|(?<=\p{L})\d++(?=[.-])"
_REPEATED_LINE = r"(\n[^\n]++)(?:\1(?=\n|\z))++"
_SEPARATORS = r"""\s/.=:;,|&'"()"""
_TOKEN = f"[{_SEPARATORS}]*+[^{_SEPARATORS}]++|[{_SEPARATORS}]++"


def learn_templates(events: DataFrame, min_variants: int = 4) -> DataFrame:
    """Map each distinct `command` to a `template`, iterating until no new placeholders are found."""
    masked = regexp_replace(
        regexp_replace("command", _VARIABLE_PATTERN, PLACEHOLDER),
        _REPEATED_LINE,
        "$1\n<...>",
    )
    templates = materialize(
        commands(events).select("command").distinct().withColumn("template", masked)
    )
    while True:
        generalised = Lookup.of(
            _generalise(templates.select("template").distinct(), min_variants)
        )
        if not generalised.stats["rows"]:
            return templates
        updated = generalised.join(templates, ["template"])
        templates = materialize(
            updated.select("command", coalesce("general", "template").alias("template"))
        )


def template_usage(events: DataFrame, templates: DataFrame) -> DataFrame:
    """Summarise each template with its placeholder, command, request and caller counts, and an example command."""
    execs = commands(events).select("command", "event_id", "user_name", "event_time")
    return (
        Lookup.of(templates)
        .join(execs, ["command"], "inner")
        .groupBy("template")
        .agg(
            regexp_count("template", lit(rf"\Q{PLACEHOLDER}\E")).alias("slots"),
            count_distinct("command").alias("commands"),
            count_distinct("event_id").alias("requests"),
            count_distinct("user_name").alias("users"),
            *first_and_last_seen(),
            F.min("command").alias("example"),
        )
    )


def _generalise(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the templates that gain placeholders, with the generalised form in `general`."""
    tokenised = templates.withColumns(
        {
            "id": xxhash64("template"),
            "tokens": regexp_extract_all("template", lit(_TOKEN), 0),
        }
    )
    words = _context_hashes(tokenised)
    frequent_contexts = Lookup.of(
        words.groupBy("context").count().filter(col("count") >= min_variants)
    )
    variable_words = frequent_contexts.join(words, ["context"], "left_semi")
    variable_positions = variable_words.groupBy("id").agg(
        flatten(collect_list("positions")).alias("slots")
    )

    def mask_if_variable(token: Column, position: Column) -> Column:
        return when(
            array_contains("slots", position),
            concat(_leading_separators(token), lit(PLACEHOLDER)),
        ).otherwise(token)

    generalised = array_join(transform("tokens", mask_if_variable), "").alias("general")
    return (
        tokenised.join(variable_positions, "id")
        .select("template", generalised)
        .filter("general != template")
    )


def _context_hashes(tokenised: DataFrame) -> DataFrame:
    """Compute a `context` hash for each word after the program name, covering the template without that word.

    The word's hashes are XORed out of the hash of all tokens, so the cost is linear in the template length.
    """
    token_hashes = transform(
        "tokens", lambda token, position: xxhash64(position, token)
    )
    template_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    token = col("token")
    other_tokens_hash = col("whole").bitwiseXOR(bit_xor(xxhash64("position", token)))
    separator_hash = bit_xor(xxhash64("position", _leading_separators(token)))
    return (
        tokenised.select("id", "tokens", template_hash.alias("whole"))
        .select("id", "whole", posexplode("tokens").alias("position", "token"))
        .withColumn("word", regexp_replace(token, f"[{_SEPARATORS}]", ""))
        .filter("position > 0 AND word != ''")
        .groupBy("id", "whole", "word")
        .agg(
            collect_list("position").alias("positions"),
            xxhash64(other_tokens_hash, separator_hash).alias("context"),
        )
    )


def _leading_separators(token: Column) -> Column:
    """Extract the separators that precede the word in a token."""
    return regexp_extract(token, rf"\A[{_SEPARATORS}]*+", 0)
