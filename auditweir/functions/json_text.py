"""Strict, typed JSON decoding using Spark's built-in parsers.

Audit logs need strict parsing, but `from_json` alone is lenient: it ignores trailing content,
recovers from some syntax errors and coerces the number 5 to the string "5". The rules here are:

* input is valid if it is exactly one RFC 8259 value, with nothing but whitespace around it;
* for duplicate object keys, the last value is used;
* a field that is missing or does not match its declared type is null.

Well-formed records cost one `from_json` pass over the declared fields. Only those that this fast path cannot
validate are parsed again as a variant, which is exact but two to three times slower.
Long input that also fails there may only exceed the parser's limits on depth, digits or key length.
It is rewritten to fit them and parsed a third time, so that no API client can use the limits to hide an event.
That parse determines validity and the declared fields. Other values are extracted from the original text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    octet_length,
    replace,
    schema_of_variant,
    sha2,
    to_json,
    unhex,
    when,
)

from auditweir.functions.json_layout import (
    SAFE_DEPTH,
    MIN_OVER_LIMIT_LENGTH,
    minify,
    extract_paths,
    fit_to_parser_limits,
)
from auditweir.functions.sql_text import let, literal, struct

STRING = "string"
INT = "int"
BOOLEAN = "boolean"
STRINGS = "array<string>"

# Parse outcomes: the values of the `json_form` column.
OBJECT = "object"
OTHER_VALUE = "other_value"
INVALID = "invalid"

# Spark's parsers stop at the end of the first value. Each input is therefore parsed as the first element
# of an array whose second element holds this random sentinel key. The sentinel ends up at that index only
# if the input is one complete value.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"
_VARIANT_TYPES = {INT: "BIGINT", BOOLEAN: "BOOLEAN"}

# Copying a deeply nested variant, or inferring its schema, can overflow the stack and crash the executor.
# Containers are therefore detected by casting to these types, which does not traverse their contents.
_ANY_OBJECT = "struct<>"
_ANY_ARRAY = "array<struct<>>"

# Matches a non-string value that `from_json` has coerced into a string field, given one field per line.
# A false positive on a real string only costs the second parse.
_FORCED_STRING = r'\n(?:[\[{"]|(?:true|false|-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)\n)'


class Field(NamedTuple):
    """A typed leaf field of a JSON object, addressed by its key path from the root."""

    path: tuple[str, ...]
    kind: str = STRING

    @classmethod
    def at(cls, dotted_path: str, data_type: str = STRING) -> Field:
        return cls(tuple(dotted_path.split(".")), data_type)

    @property
    def dotted(self) -> str:
        return ".".join(self.path)


def decode(df: DataFrame, json_col: str, fields: Mapping[str, Field]) -> DataFrame:
    """Add `json_form` and one column per field, decoded from `json_col`. No rows are dropped."""
    schema = _fold_paths(
        [*fields.values(), Field((_SENTINEL_KEY,), BOOLEAN)],
        lambda members: "struct<"
        + ",".join(f"`{key}`:{data_type}" for key, data_type in members.items())
        + ">",
    )
    wrapped = f"""concat('{{"{_SENTINEL_KEY}":', {_wrap_in_array(json_col)}, '}}')"""
    fast_parse = f"from_json({wrapped}, '{_SENTINEL_KEY} array<{schema}>, flaw string', {_STRICT_JSON_OPTIONS})"
    value = f"get(quick.{_SENTINEL_KEY}, 0)"
    sentinel = f"get(quick.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}"

    fast_fields = {
        name: f"{value}.`{'`.`'.join(field.path)}`" for name, field in fields.items()
    }
    string_fields = [
        fast_fields[name]
        for name, field in fields.items()
        if field.kind in (STRING, STRINGS)
    ]
    lines = "concat_ws(" + ", ".join(["chr(10)", "''", *string_fields, "''"]) + ")"
    use_fast_path = f"quick.flaw IS NULL AND {value} IS NOT NULL AND {sentinel} AND NOT {lines} RLIKE {literal(_FORCED_STRING)}"

    variant_fields = {
        name: _get_typed_value(_variant_path_literal(field.path), field.kind)
        for name, field in fields.items()
    }
    is_object = f"try_variant_get(exact, '$[0]', '{_ANY_OBJECT}') IS NOT NULL"
    json_form = (
        f"if(exact IS NULL, '{INVALID}', if({is_object}, '{OBJECT}', '{OTHER_VALUE}'))"
    )

    fast_result = struct({"json_form": f"'{OBJECT}'", **fast_fields})
    variant_result = _with_variant(
        json_col, struct({"json_form": json_form, **variant_fields})
    )
    return _add_columns(
        df,
        let(
            "quick", fast_parse, f"if({use_fast_path}, {fast_result}, {variant_result})"
        ),
    )


def decode_members(
    df: DataFrame, json_col: str, paths: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Add one variant column per key path, for members whose type is not known in advance.

    If valid input exceeds the parser's limits, `originals` lists each member's JSON text, in the order of `paths`.
    A member that itself exceeds the limits appears only there, and its variant is null.
    """
    variant_fields = {name: _member(path) for name, path in paths.items()} | {
        "originals": "cast(NULL AS array<string>)"
    }
    fallback_fields = {
        name: f"try_parse_json(cuts[{index}])" for index, name in enumerate(paths)
    } | {"originals": "cuts"}
    fallback_result = let(
        "cuts",
        extract_paths(minify(f"`{json_col}`"), paths.values()),
        struct(fallback_fields),
    )
    members = f"if(direct IS NULL AND exact IS NOT NULL, {fallback_result}, {struct(variant_fields)})"
    return _add_columns(df, _with_variant(json_col, members))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, boolean, null or number."""
    scalar_types = expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')")
    return (
        when(value.try_cast(_ANY_OBJECT).isNotNull(), "object")
        .when(value.try_cast(_ANY_ARRAY).isNotNull(), "array")
        .when(
            value.isNotNull(),
            coalesce(scalar_types[schema_of_variant(value)], lit("number")),
        )
    )


def schema_digest(value: Column, text: Column) -> Column:
    """Return a hash that two variants share only if their keys and types match. `text` is the variant's source JSON."""
    return unhex(
        sha2(when(is_shallow(text), schema_of_variant(value)).otherwise(text), 256)
    )


def is_shallow(text: Column) -> Column:
    """Return whether the JSON text has too few opening brackets to be nested deeper than `SAFE_DEPTH`."""
    without_brackets = replace(replace(text, lit("{")), lit("["))
    return octet_length(text) - octet_length(without_brackets) <= SAFE_DEPTH


def might_contain(text: Column, word: str) -> Column:
    """Prefilter JSON text without parsing it. False only if no key or string equals this ASCII word.

    Letters can be written as `\\u00XX` escapes, so input with an escaped letter always passes.
    """
    return text.contains(f'{word}"') | (
        text.contains("\\u00") & text.rlike(r"\\u00[4-7]")
    )


def build_nested_struct(paths: Mapping[str, tuple[str, ...]]) -> Column:
    """Build a nested struct with each named column at its key path."""
    return expr(
        _fold_paths([(path, f"`{column}`") for column, path in paths.items()], struct)
    )


def set_json_values(
    json_col: str, updates: Sequence[tuple[tuple[str, ...], str]]
) -> Column:
    """Return the JSON text in `json_col` with each non-null variant column set at its key path.

    An update overwrites the existing value and any non-object along its path. Shorter paths are set before longer
    ones, and the last update to a path takes precedence.
    """

    def merge_updates(
        base: str, subtree_updates: Sequence[tuple[tuple[str, ...], str]], depth: int
    ) -> str:
        override_columns = [
            column for path, column in subtree_updates if len(path) == depth
        ]
        value = f"coalesce({', '.join([*reversed(override_columns), base])})"
        nested_updates = [
            (path, column) for path, column in subtree_updates if len(path) > depth
        ]
        if not nested_updates:
            return value
        members, entries = f"members_{depth}", []
        for key in dict.fromkeys(path[depth] for path, _ in nested_updates):
            child_updates = [
                (path, column) for path, column in nested_updates if path[depth] == key
            ]
            entries += [
                literal(key),
                merge_updates(f"{members}[{literal(key)}]", child_updates, depth + 1),
            ]
        updated_members = (
            f"map_filter(map({', '.join(entries)}), (key, new) -> new IS NOT NULL)"
        )
        rebuilt = f"to_variant_object(map_zip_with({members}, {updated_members}, (key, old, new) -> coalesce(new, old)))"
        merged_object = let(
            members,
            f"coalesce(try_cast({value} AS map<string,variant>), map())",
            rebuilt,
        )
        return f"if(coalesce({', '.join(column for _, column in nested_updates)}) IS NULL, {value}, {merged_object})"

    return to_json(expr(merge_updates(f"try_parse_json(`{json_col}`)", updates, 0)))


def _fold_paths(
    leaves: Iterable[tuple[tuple[str, ...], Any]],
    combine: Callable[[dict[str, Any]], Any],
) -> Any:
    """Build a tree from (path, leaf) pairs, applying `combine` to the members of each object bottom-up."""
    branches: dict[str, list] = {}
    for path, leaf in leaves:
        if not path:
            return leaf
        branches.setdefault(path[0], []).append((path[1:], leaf))
    return combine(
        {key: _fold_paths(branch, combine) for key, branch in branches.items()}
    )


def _add_columns(df: DataFrame, struct_expr: str) -> DataFrame:
    # Without this setting the variant parser rejects duplicate keys instead of keeping the last.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # A generator stops the optimiser from inlining the parse into every filter and column that uses it.
    return df.selectExpr("*", f"inline_outer(array({struct_expr}))")


def _with_variant(json_col: str, body: str) -> str:
    """Return SQL for `body` with `exact` bound to the [input, sentinel] variant, or to null for invalid JSON.

    If `direct` is null, `exact` was parsed from a copy rewritten to fit the parser's limits.
    """
    validated = (
        f"if(try_variant_get(pair, '$[1].{_SENTINEL_KEY}', 'boolean'), pair, NULL)"
    )
    rewritten = f"if(octet_length(`{json_col}`) >= {MIN_OVER_LIMIT_LENGTH}, {fit_to_parser_limits(_append_sentinel(json_col))}, NULL)"
    parsed_pair = f"coalesce(direct, try_parse_json({rewritten}))"
    return let(
        "direct",
        f"try_parse_json({_wrap_in_array(json_col)})",
        let("exact", let("pair", parsed_pair, validated), body),
    )


def _wrap_in_array(json_col: str) -> str:
    return f"concat('[', {_append_sentinel(json_col)}, ']')"


def _append_sentinel(json_col: str) -> str:
    return f"""concat(`{json_col}`, '\\n,{{"{_SENTINEL_KEY}":true}}')"""


def _member(path: tuple[str, ...]) -> str:
    """Return SQL for the variant at a key path. Keys that variant path syntax cannot express use a map lookup."""
    if all(key and '"' not in key for key in path):
        return f"try_variant_get(exact, {_variant_path_literal(path)})"
    return f"try_cast({_member(path[:-1])} AS map<string,variant>)[{literal(path[-1])}]"


def _get_typed_value(path: str, data_type: str) -> str:
    """Return SQL for the value at a variant path. Values and array elements of the wrong type become null."""

    def extract_as(target_type: str) -> str:
        return f"try_variant_get(exact, {path}, '{target_type}')"

    if data_type == STRING:
        # Any variant can be cast to string, but only a string can be cast to binary.
        return f"string({extract_as('binary')})"
    if data_type == STRINGS:
        element = _get_typed_value(f"concat({path}, '[', index, ']')", STRING)
        return f"transform({extract_as(_ANY_ARRAY)}, (item, index) -> {element})"
    is_scalar = (
        f"{extract_as(_ANY_OBJECT)} IS NULL AND {extract_as(_ANY_ARRAY)} IS NULL"
    )
    return f"if({is_scalar} AND schema_of_variant({extract_as('variant')}) = '{_VARIANT_TYPES[data_type]}', {extract_as(data_type)}, NULL)"


def _variant_path_literal(path: tuple[str, ...]) -> str:
    return literal("$[0]" + "".join(f'["{key}"]' for key in path))
