"""Resample a corpus to target source and domain weights using soft domain assignments.

Each document has exactly one source and a classifier posterior for each domain. Its sampling rate is its expected
number of copies in the mixture. Rates are fitted by projected gradient descent on the squared error between the target
and expected token counts of every source and domain, so both sets of targets are optimized jointly.

Each gradient step has one value per target. Source steps stay in a DataFrame, which scales to any number of sources.
Tasks replay the steps to compute a document's rate, so no per-document state is stored between iterations.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    struct,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from auditweir.llm.frames import (
    compute_columns,
    alias_passthrough_columns,
    share,
    restore_passthrough_columns,
    deterministic_uniform,
    sanitized_text,
)
from auditweir.llm.naive_bayes import BUCKETS, NaiveBayes, fit_naive_bayes
from auditweir.llm.texts import hash_strings, tokenize_words
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize, materialize_with_stats

# A document's source and domain memberships sum to 2, which bounds the curvature: any step size below 1 descends.
STEP_SIZE = 0.8
# Stop early on infeasible targets once the relative loss improvement falls below this threshold.
MIN_IMPROVEMENT = 0.01


def fit_domain_classifier(labelled_df: DataFrame, label_col: str) -> NaiveBayes:
    """Fit a bag-of-words domain classifier on the rows where `label_col` is not null."""
    return fit_naive_bayes(labelled_df, label_col, _word_buckets)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available (supply), target and expected token counts.

    `sources` has the columns `source`, `supply`, `target`, `expected`, `max_rate` and `steps`. The vectors have one
    element per domain. If source weights were given, any source not in `named` is treated as the null source.
    """

    classifier: NaiveBayes
    named: list[str] | None
    first_rate: float
    sources: Lookup
    domain_supply: np.ndarray
    domain_targets: np.ndarray
    domain_expected: np.ndarray
    domain_steps: tuple[list[float], ...] = ()

    def rate(self) -> Column:
        """Compute the sampling rate by replaying the gradient steps. Requires `posteriors` and a join to `sources`."""

        def combine_steps(source_step: Column, domain_step: Column) -> Column:
            terms = zip_with(
                "posteriors", domain_step, lambda posterior, step: posterior * step
            )
            return aggregate(terms, source_step, lambda acc, term: acc + term)

        def clip_rate(rate: Column) -> Column:
            return least(greatest(rate, lit(0.0)), "max_rate")

        steps = zip_with(
            "steps",
            _json_literal(self.domain_steps, "array<array<double>>"),
            combine_steps,
        )
        return aggregate(
            steps,
            clip_rate(lit(self.first_rate)),
            lambda rate, step: clip_rate(rate - step),
        )


def fit_mixture(
    docs: DataFrame,
    classifier: NaiveBayes,
    source_weights: Mapping[str | None, float] | None = None,
    domain_weights: Mapping[str, float] | None = None,
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    exponent: float = 0.7,
    tolerance: float = 0.002,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] for a mixture of `budget` times the corpus's token (word) count.

    Weights are relative, and omitted entries get zero weight. The key None covers null and all unlisted sources.
    Weights default to each source's or domain's share of the corpus raised to `exponent`, which upsamples small ones.
    Fitting converges when every total is within `tolerance` of its target, relative to the larger of target and supply.
    Targets that conflict or are infeasible under `max_rate` get the least-squares solution, which the result reports.

    If `budget` is None, use the largest budget at which no source or domain target exceeds `max_rate` times its supply.
    """
    if (
        min(
            [
                budget or 0,
                max_rate,
                *(source_weights or {}).values(),
                *(domain_weights or {}).values(),
            ]
        )
        < 0
    ):
        raise ValueError("weights, budget and max_rate must not be negative")
    if unknown := set(domain_weights or ()) - set(classifier.classes):
        raise ValueError(f"the classifier does not know the domains {sorted(unknown)}")
    named_sources = (
        None if source_weights is None else sorted(set(source_weights) - {None})
    )
    inputs_df = _prepare_fit_inputs(docs, classifier, named_sources)
    num_domains = len(classifier.classes)

    supply_df = _tokens_by_source(
        inputs_df, ["source"], lit(1.0), num_domains
    ).withColumnRenamed("expected", "supply")
    weighted_df = supply_df.withColumn(
        "weight", _source_weight(source_weights, exponent)
    )
    aggs = {
        "supply": F.sum("supply"),
        "weight": F.sum("weight"),
        "usable": count_if(expr("supply * weight > 0")),
    }
    min_supply_ratio = expr("min(if(supply * weight > 0, supply / weight, NULL))")
    weighted_df, totals = materialize_with_stats(
        weighted_df, **aggs, scarcest=min_supply_ratio, **_domain_sums(num_domains)
    )
    if totals["supply"] and not totals["usable"]:
        raise ValueError(
            "no source with a weight occurs in the corpus, so the mix would be empty"
        )
    supply = _domain_vector(totals, num_domains)
    shares = _domain_shares(classifier.classes, domain_weights, supply, exponent)
    if budget is None:
        budget = max_rate * _budget_without_repeats(totals, supply, shares)
    target_tokens = budget * (totals["supply"] or 0)
    sources_df = weighted_df.select(
        "source",
        "supply",
        (col("weight") * target_tokens / (totals["weight"] or 1)).alias("target"),
        when(col("weight") > 0, float(max_rate)).otherwise(0.0).alias("max_rate"),
        array().cast("array<double>").alias("steps"),
    )
    initial = Mixture(
        classifier,
        named_sources,
        float(budget),
        Lookup.of(sources_df),
        supply,
        target_tokens * shares,
        supply,
    )
    return _descend(inputs_df, initial, tolerance)


def with_sampling_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, the most likely `domain`, the sampling `rate`, and `copies` (the stochastically rounded rate).

    Rounding is determined by seed, id and text, so duplicate rows get the same result. A null or empty text has zero
    tokens and the classifier's priors as its posteriors. If there are no domains, `domain` is null and the rate depends
    only on the source. Ties go to the domain that sorts first. Null is treated as a regular source, and a source with
    no target has rate zero. Other columns pass through unless an output column has the same name.

    Texts are shuffled, with skewed sources salted, only if the source table is too large to broadcast.
    """
    draw = deterministic_uniform(lit(seed), "doc_id", "text")
    keyed_df = alias_passthrough_columns(
        docs,
        text=sanitized_text(),
        source=_source_key(col("source"), mixture.named),
        draw=draw,
    )
    scored_df = mixture.sources.join(keyed_df, ["source"]).select(
        "*", _domain_posteriors(docs, mixture.classifier, col("text"))
    )
    argmax_pos = array_position("posteriors", array_max("posteriors")).cast("int")
    domain = try_element_at(
        _json_literal(mixture.classifier.classes, "array<string>"), argmax_pos
    )
    rates_df = scored_df.withColumns(
        {"domain": domain, "rate": zeroifnull(mixture.rate())}
    )
    copies_df = rates_df.withColumn("copies", expr("int(floor(rate + draw))"))
    return restore_passthrough_columns(
        copies_df, docs, ["n_tokens", "domain", "rate", "copies"]
    )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the corpus, emitting each full row `copies` times as computed by `with_sampling_rates`."""
    aliased_df = alias_passthrough_columns(
        docs, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    exploded_df = with_sampling_rates(aliased_df, mixture, seed).withColumn(
        "copy", explode(array_repeat(lit(0), "copies"))
    )
    return restore_passthrough_columns(exploded_df, docs, [])


def _word_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = tokenize_words(texts)
    yield (hash_strings(pc.utf8_lower(words.distinct)) % BUCKETS).astype(np.intp)[
        words.ids
    ], words.offsets


def _domain_posteriors(docs: DataFrame, classifier: NaiveBayes, text: Column) -> Column:
    """Compute the `n_tokens` and `posteriors` columns from `text`."""
    get_classifier = share(docs.sparkSession, classifier)

    def score_batch(texts: pa.Array) -> list:
        buckets, offsets = next(_word_buckets(texts))
        posteriors = (
            get_classifier()
            .posteriors([(buckets, offsets)], len(texts))
            .astype(np.float32)
        )
        list_offsets = np.arange(len(texts) + 1) * posteriors.shape[1]
        return [
            np.diff(offsets),
            pa.ListArray.from_arrays(list_offsets, posteriors.ravel()),
        ]

    return compute_columns(score_batch, "n_tokens long, posteriors array<float>", text)


def _prepare_fit_inputs(
    docs: DataFrame, classifier: NaiveBayes, named_sources: list[str] | None
) -> DataFrame:
    """Materialize the per-document fit inputs, plus a zero-token placeholder row for each source weight key."""
    inputs_df = docs.select(
        _source_key(col("source"), named_sources),
        _domain_posteriors(docs, classifier, sanitized_text()),
    )
    if named_sources is not None:
        names_df = docs.sparkSession.range(1).select(
            explode(_json_literal([*named_sources, None], "array<string>")).alias(
                "name"
            )
        )
        placeholders_df = names_df.select(
            _source_key(col("name"), None), lit(0).alias("n_tokens")
        )
        inputs_df = inputs_df.unionByName(placeholders_df, allowMissingColumns=True)
    return materialize(inputs_df)


def _source_key(source: Column, named_sources: list[str] | None) -> Column:
    """Build a null-safe join key by wrapping the source `name` in a struct."""
    name = source.cast("string")
    return struct(
        (name if named_sources is None else when(name.isin(named_sources), name)).alias(
            "name"
        )
    ).alias("source")


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        return when(col("supply") > 0, col("supply") ** exponent).otherwise(0.0)
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    return coalesce(
        _json_literal(by_name, "map<string,double>")[col("source.name")],
        lit(weights.get(None, 0)),
    )


def _domain_shares(
    names: Sequence[str], weights: Mapping | None, supply: np.ndarray, exponent: float
) -> np.ndarray:
    if weights is None:
        raw_weights = (supply > 0) * supply**exponent
    else:
        raw_weights = np.array([weights.get(name, 0) for name in names], float)
    return raw_weights / (raw_weights.sum() or 1)


def _budget_without_repeats(
    totals: Mapping[str, float], supply: np.ndarray, shares: np.ndarray
) -> float:
    """Return the largest budget that oversamples no source or domain, ignoring those with no tokens."""
    if not totals["supply"]:
        return 1.0
    is_active = supply * shares > 0
    max_tokens = np.min(
        supply[is_active] / shares[is_active],
        initial=totals["scarcest"] * totals["weight"],
    )
    return float(max_tokens / totals["supply"])


def _descend(inputs_df: DataFrame, mixture: Mixture, tolerance: float) -> Mixture:
    """Run gradient descent. Each iteration scans `inputs_df` once and collects only the domain totals and the loss."""
    supply = mixture.domain_supply
    targets = mixture.domain_targets
    num_domains = len(mixture.domain_supply)
    state_cols = mixture.sources.rows.columns
    previous_loss = np.inf
    source_residual = expr("if(supply > 0, expected - target, 0)")
    source_gradient = source_residual / greatest("supply", lit(1))
    metrics = {
        "loss": zeroifnull(F.sum(source_gradient * source_residual)),
        "unmet": count_if(
            F.abs(source_residual) > tolerance * greatest("target", "supply")
        ),
        **_domain_sums(num_domains),
    }

    def append_step(sources_df: DataFrame) -> DataFrame:
        return sources_df.withColumn(
            "steps", array_append("steps", STEP_SIZE * source_gradient)
        ).select(state_cols)

    while True:
        totals_df = _tokens_by_source(
            mixture.sources.join(inputs_df, ["source"]),
            state_cols,
            mixture.rate(),
            num_domains,
        )
        sources = Lookup.of(totals_df, **metrics)
        expected = _domain_vector(sources.stats, num_domains)
        residual = np.where(supply > 0, expected - targets, 0)
        gradient = residual / np.maximum(supply, 1)
        loss = sources.stats["loss"] + gradient @ residual
        converged = not sources.stats["unmet"] and np.all(
            abs(residual) <= tolerance * np.maximum(targets, supply)
        )
        if converged or loss > (1 - MIN_IMPROVEMENT) * previous_loss:
            return replace(mixture, sources=sources, domain_expected=expected)
        domain_steps = (*mixture.domain_steps, (STEP_SIZE * gradient).tolist())
        mixture = replace(
            mixture, sources=sources.narrowed(append_step), domain_steps=domain_steps
        )
        previous_loss = loss


def _tokens_by_source(
    inputs_df: DataFrame, keys: Sequence[str], rate: Column, num_domains: int
) -> DataFrame:
    """Sum `expected` tokens per source, with a `by_domain` breakdown. Partial aggregation handles skewed sources."""
    tokens_df = inputs_df.select(
        *keys, "posteriors", (col("n_tokens") * rate).alias("tokens")
    )
    by_domain = array(
        *(expr(f"sum(tokens * posteriors[{domain}])") for domain in range(num_domains))
    )
    return tokens_df.groupBy(*keys).agg(
        F.sum("tokens").alias("expected"),
        by_domain.cast("array<double>").alias("by_domain"),
    )


def _domain_sums(num_domains: int) -> dict[str, Column]:
    return {
        f"domain{domain}": expr(f"zeroifnull(sum(by_domain[{domain}]))")
        for domain in range(num_domains)
    }


def _domain_vector(totals: Mapping[str, float], num_domains: int) -> np.ndarray:
    return np.array([totals[f"domain{domain}"] for domain in range(num_domains)], float)


def _json_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
