"""A hierarchical empirical Bayes quality filter that combines a text classifier with host and path priors.

For each labelled defect, a text classifier assigns every document a likelihood ratio. Its predictions over the whole
corpus are aggregated by path and by host. Each path's defect rate is shrunk toward its host's, and each host's toward
the global rate, with more shrinkage for smaller groups. Prior strengths are estimated from the same aggregates. A
document's posterior odds are its path's odds times its own likelihood ratio.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract,
    struct,
    try_parse_url,
    when,
)

from auditweir.llm import ragged
from auditweir.llm.frames import (
    compute_columns,
    iter_bounded_batches,
    alias_passthrough_columns,
    share,
    sum_vectors,
    restore_passthrough_columns,
    deterministic_uniform,
    sanitized_text,
)
from auditweir.llm.texts import byte_view, hash_strings, tokenize_words
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize, materialize_with_stats

TERM_BITS = 18
TERM_BUCKETS = 1 << TERM_BITS
STEM_LENGTH = 5
# Pseudo-count, in documents, for shrinking a term's defect rate toward the base rate.
TERM_PRIOR_DOCS = 4.0
# Thresholds for the term count features, as fractions of the distance from the base rate to 1.
TERM_RATE_THRESHOLDS = (0.4, 0.6, 0.8, 0.95)
RIDGE_PENALTY = 1.0
# Rates are clipped this far from 0 and 1 so that a site's prior cannot completely override the text.
MIN_DEFECT_RATE = 1e-3
# Bounds on the prior strength: the pseudo-count, in documents, given to the parent level's rate.
PRIOR_STRENGTH_RANGE = (1.0, 1e6)


@dataclass(frozen=True)
class TextClassifier:
    """One logistic regression per defect, over text statistics and term-defect association features.

    `term_docs[d, y, t]` is the number of labelled documents with term bucket `t` that have defect `d` (`y` = 1) or
    lack it (`y` = 0). An extra trailing bucket holds the total document count.
    """

    defects: list[str]
    term_docs: np.ndarray
    weights: np.ndarray

    @property
    def posterior_columns(self) -> list[str]:
        return [f"p_{defect}" for defect in self.defects]

    @property
    def prior_logits(self) -> list[float]:
        """The log-odds of each defect among the labelled documents."""
        rates = (_overall_rate(counts) for counts in self.term_docs)
        return [math.log(rate / (1 - rate)) for rate in rates]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio in favour of each defect for each text."""
        return (
            np.einsum(
                "tdf,df->td", _build_features(texts, self.term_docs), self.weights
            )
            - self.prior_logits
        )


def fit_text_classifier(
    docs: DataFrame, labels_df: DataFrame, max_labelled: int = 50_000
) -> TextClassifier:
    """Fit on a hash sample of at most `max_labelled` labelled documents, collecting their small feature vectors.

    `labels_df` has `doc_id` and one column per defect: true or 1 if the document has the defect, null if unknown.
    Duplicate labels are resolved by majority vote, with ties treated as unknown. Only one text is used per id. A defect
    without both positive and negative examples yields no evidence and rejects no documents.
    """
    defects = [name for name in labels_df.columns if name != "doc_id"]
    train_df = _sample_labelled_texts(docs, labels_df, defects, max_labelled)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros((len(defects), 2, TERM_BUCKETS + 1))
        for batch in iter_bounded_batches(batches):
            _, terms, offsets = _extract_stats_and_terms(batch["text"])
            labels = _label_matrix(batch)
            for defect_idx, label in np.ndindex(counts.shape[:2]):
                has_label = labels[:, defect_idx] == label
                np.add.at(
                    counts[defect_idx, label],
                    terms[np.repeat(has_label, np.diff(offsets))],
                    1.0,
                )
                counts[defect_idx, label, -1] += has_label.sum()
        return counts

    term_docs = sum_vectors(
        train_df, count_terms, len(defects) * 2 * (TERM_BUCKETS + 1)
    )
    term_docs = term_docs.reshape(len(defects), 2, -1).astype(np.float32)
    get_term_docs = share(docs.sparkSession, term_docs)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            labels = _label_matrix(batch)
            table = np.dstack(
                (labels, _build_features(batch["text"], get_term_docs(), labels))
            )
            yield pa.record_batch({"table": [table.tobytes()]})

    num_features = _build_features(pa.array([""]), term_docs).shape[2]
    table_bytes = b"".join(
        row["table"] for row in train_df.mapInArrow(featurize, "table binary").collect()
    )
    by_defect = (
        np.frombuffer(table_bytes)
        .reshape(-1, len(defects), 1 + num_features)
        .swapaxes(0, 1)
    )
    train_sets = (table[table[:, 0] >= 0] for table in by_defect)
    return TextClassifier(
        defects,
        term_docs,
        np.array(
            [_fit_logistic_regression(rows[:, 1:], rows[:, 0]) for rows in train_sets]
        ),
    )


def parse_url_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's lowercased host and top-level directory, for use as `host` and `path` in `classify`."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)/", 1)


def classify(
    docs: DataFrame,
    model: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `p_<defect>`, the posterior probability of each defect, and `kept`, true if all are below `threshold`.

    A null host or path is treated as its own site, and a null text as empty. Site rates are leave-one-out: a document
    is excluded from its own prior, but its duplicates are not. Other columns pass through unless an output column has
    the same name.

    Texts are scored twice, once for the aggregates and once for the output, to avoid materializing them.
    They are shuffled, with skewed sites salted, only if the site table is too large to broadcast.
    """
    scored_df = _score_texts(
        alias_passthrough_columns(
            docs, site=_site_key(host, path), text=sanitized_text()
        ),
        model,
    )
    return restore_passthrough_columns(
        _classify_scored(scored_df, model, threshold),
        docs,
        [*model.posterior_columns, "kept"],
    )


def classify_ids(
    docs: DataFrame,
    model: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return only `doc_id` and the columns `classify` adds, handling nulls, empty texts and duplicates the same way.

    Each text is read and scored once. Only its id, site and evidence are materialized, and texts are never shuffled.
    """
    scored_df = materialize(
        _score_texts(
            docs.select("doc_id", _site_key(host, path), sanitized_text()), model
        )
    )
    return _classify_scored(scored_df, model, threshold).select(
        "doc_id", *model.posterior_columns, "kept"
    )


def _site_key(host: Column, path: Column) -> Column:
    return struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    ).alias("site")


def _score_texts(df: DataFrame, model: TextClassifier) -> DataFrame:
    """Replace `text` with one evidence (log-likelihood ratio) column per defect."""
    get_model = share(df.sparkSession, model)
    schema = ", ".join(f"evidence{i} double" for i in range(len(model.defects)))
    return df.select(
        "*",
        compute_columns(
            lambda texts: list(get_model().evidence(texts).T), schema, "text"
        ),
    ).drop("text")


def _classify_scored(
    scored_df: DataFrame, model: TextClassifier, threshold: float
) -> DataFrame:
    """Add the posterior columns and `kept` to rows with `site` and evidence columns. The input is scanned twice."""
    text_probs = [
        _sigmoid(col(f"evidence{i}") + logit)
        for i, logit in enumerate(model.prior_logits)
    ]
    sites = Lookup.of(
        site_posteriors(
            scored_df.select(
                "site", posexplode(array(*text_probs)).alias("defect", "verdict")
            )
        )
    )

    def compute_posterior(defect_idx: int) -> Column:
        counts = col("posteriors")[defect_idx]
        rate = (counts["defective"] - text_probs[defect_idx]) / (counts["docs"] - 1)
        rate = least(greatest(rate, lit(MIN_DEFECT_RATE)), lit(1 - MIN_DEFECT_RATE))
        return _sigmoid(col(f"evidence{defect_idx}") + log(rate / (1 - rate)))

    posterior_cols = {
        name: compute_posterior(i) for i, name in enumerate(model.posterior_columns)
    }
    posteriors_df = sites.join(scored_df, ["site"]).withColumns(posterior_cols)
    return posteriors_df.withColumn(
        "kept", reduce(and_, (col(name) < threshold for name in posterior_cols))
    )


def site_posteriors(predictions_df: DataFrame) -> DataFrame:
    """Compute `posteriors` per `site` (a host and path struct), mapping `defect` to Beta counts (`defective`, `docs`).

    The input has one probability, `verdict`, per document and defect. The counts are the path's observed counts plus
    pseudo-counts at its host's rate, whose strength depends on how similar paths are within hosts. The host's rate is
    estimated in the same way from its other paths and the global rate.
    """
    docs = col("docs")
    defective = col("defective")
    probability = col("verdict")
    paths_df = predictions_df.groupBy("site", "defect").agg(
        count("*").cast("double").alias("docs"),
        F.sum(probability).alias("defective"),
        F.sum(probability**2).alias("squares"),
    )
    paths_df = materialize(paths_df.withColumn("host", struct("site.host", "defect")))
    priors = {
        moments["defect"]: _estimate_priors(moments)
        for moments in _compute_anova_sums(paths_df).collect()
    }
    global_rate, host_strength, path_strength = (
        lit([priors[defect][i] for defect in sorted(priors)]).cast("array<double>")[
            col("defect")
        ]
        for i in range(3)
    )
    # Downweight large paths so that each contributes at most `path_strength` effective documents to its host.
    weight = path_strength / (docs + path_strength)
    paths_df = paths_df.withColumns(
        {"told_docs": weight * docs, "told_defective": weight * defective}
    )
    hosts_df = paths_df.groupBy("host").agg(
        *(F.sum(f"told_{name}").alias(f"host_{name}") for name in ("docs", "defective"))
    )
    host_sample_size = F.expr("host_docs - told_docs") + host_strength
    host_rate = (
        F.expr("host_defective - told_defective") + host_strength * global_rate
    ) / host_sample_size
    # Uncertainty in the host's rate adds to the between-path variance.
    strength = 1 / (1 / path_strength + 1 / host_sample_size)
    counts = struct(
        (defective + strength * host_rate).alias("defective"),
        (docs + strength).alias("docs"),
    )
    posteriors = map_from_entries(collect_list(struct("defect", counts))).alias(
        "posteriors"
    )
    return (
        Lookup.of(hosts_df)
        .join(paths_df, ["host"], "inner")
        .groupBy("site")
        .agg(posteriors)
    )


def _compute_anova_sums(paths_df: DataFrame) -> DataFrame:
    """Compute the sums required for a nested ANOVA of each defect."""
    path_exprs = {
        "paths": "1",
        "docs": "docs",
        "defective": "defective",
        "doc_squares": "squares",
        "path_squares": "defective * defective / docs",
        "path_sizes": "docs * docs",
    }
    host_exprs = {name: name for name in path_exprs} | {
        "hosts": "1",
        "host_squares": "defective * defective / docs",
        "host_sizes": "docs * docs",
        "path_sizes_in_host": "path_sizes / docs",
    }
    hosts_df = paths_df.groupBy("host", "defect").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in path_exprs.items())
    )
    return hosts_df.groupBy("defect").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in host_exprs.items())
    )


def _estimate_priors(sums: Row) -> tuple[float, float, float]:
    """Estimate the global defect rate and the host-level and path-level prior strengths, as document pseudo-counts.

    Uses the method of moments: each strength is the within-group variance divided by that level's variance component.
    """

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares, 0.0) / dof if dof > 0.5 else 0.0

    within_var = estimate_variance(
        sums.doc_squares - sums.path_squares, sums.docs - sums.paths
    )
    if sums.docs == sums.paths:
        within_var = estimate_variance(
            sums.doc_squares - sums.host_squares, sums.docs - sums.hosts
        )
    between_paths = (
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * within_var
    )
    path_var = estimate_variance(between_paths, sums.docs - sums.path_sizes_in_host)
    between_hosts = (
        sums.host_squares
        - sums.defective**2 / sums.docs
        - (sums.hosts - 1) * within_var
    )
    between_hosts -= (sums.path_sizes_in_host - sums.path_sizes / sums.docs) * path_var
    host_var = estimate_variance(between_hosts, sums.docs - sums.host_sizes / sums.docs)
    strengths = [
        within_var / variance if variance else math.inf
        for variance in (host_var, path_var)
    ]
    return (
        sums.defective / sums.docs,
        *np.clip(strengths, *PRIOR_STRENGTH_RANGE).tolist(),
    )


def _sample_labelled_texts(
    docs: DataFrame, labels_df: DataFrame, defects: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows of `text` and `verdicts`, which holds a label per defect: 1, 0, or -1 if unknown."""
    positive_rates = (
        avg(labels_df[defect].cast("boolean").cast("int")) for defect in defects
    )
    majority_labels = array(
        *(
            when(rate > 0.5, 1).when(rate < 0.5, 0).otherwise(-1)
            for rate in positive_rates
        )
    )
    resolved_df = (
        labels_df.groupBy("doc_id")
        .agg(majority_labels.alias("verdicts"))
        .filter(array_max("verdicts") >= 0)
    )
    eligible_df, eligible_stats = materialize_with_stats(
        resolved_df.join(docs.groupBy("doc_id").count(), "doc_id")
    )
    # Downsample first so that tasks do not each send `max_rows` rows to the global limit.
    draw = deterministic_uniform("doc_id")
    sample_df = (
        eligible_df.filter(draw * eligible_stats["rows"] < 2 * max_rows)
        .orderBy(draw)
        .limit(max_rows)
    )
    sample_df, sample_stats = materialize_with_stats(
        sample_df, repeated=count_if(col("count") > 1)
    )
    examples_df = docs.select("doc_id", sanitized_text()).join(
        broadcast(sample_df), "doc_id"
    )
    if not sample_stats["repeated"]:
        return examples_df.select("text", "verdicts")
    deduped_df = (
        examples_df.filter("count > 1")
        .groupBy("doc_id", "verdicts")
        .agg(F.max("text").alias("text"))
    )
    return (
        examples_df.filter("count = 1")
        .select("text", "verdicts")
        .union(deduped_df.select("text", "verdicts"))
    )


def _label_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["verdicts"].flatten().to_numpy().reshape(len(batch), -1)


def _extract_stats_and_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's statistics and a ragged array of its distinct terms (hashed normalized words and stems)."""
    words = tokenize_words(texts)
    normalized = pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
    text_bits = ragged.segment_ids(words.counts) << TERM_BITS
    forms = (
        normalized,
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH), "", "-"
        ),
    )
    keys = np.concatenate(
        [
            text_bits | (hash_strings(form) % TERM_BUCKETS).astype(np.int64)[words.ids]
            for form in forms
        ]
    )
    keys = np.sort(keys.astype(np.min_scalar_type(len(texts) << TERM_BITS)))
    keys = np.concatenate((keys[:1], keys[1:][keys[1:] != keys[:-1]])).astype(np.int64)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << TERM_BITS)

    word_bytes, byte_offsets = byte_view(words.distinct)
    lengths = np.diff(byte_offsets)
    num_bytes = np.maximum(words.totals(lengths), 1)
    num_words = np.maximum(words.counts, 1)
    punctuation, uppercase, digits = (
        ragged.segment_sum(
            np.isin(np.arange(256), list(charset.encode()))[word_bytes], byte_offsets
        )
        for charset in (string.punctuation, string.ascii_uppercase, string.digits)
    )
    text_stats = [
        np.log1p(words.counts),
        np.log1p(np.diff(offsets)),
        np.log(num_bytes / num_words),
        *(
            words.totals(per_word) / num_bytes
            for per_word in (punctuation, uppercase, digits)
        ),
        *(
            words.totals(per_word) / num_words
            for per_word in (punctuation == lengths, punctuation > 1, uppercase > 1)
        ),
    ]
    return np.column_stack(text_stats), keys % TERM_BUCKETS, offsets


def _build_features(
    texts: pa.Array, term_docs: np.ndarray, labels: np.ndarray | None = None
) -> np.ndarray:
    """Build the features for each text and defect. Given `labels`, `term_docs` counts are leave-one-out."""
    text_stats, terms, offsets = _extract_stats_and_terms(texts)
    terms_per_text = np.diff(offsets)
    features = []
    for defect_idx, counts in enumerate(term_docs):
        negatives = counts[0].take(terms)
        positives = counts[1].take(terms)
        if labels is not None:
            negatives -= np.repeat(labels[:, defect_idx] == 0, terms_per_text)
            positives -= np.repeat(labels[:, defect_idx] == 1, terms_per_text)
        base_rate = _overall_rate(counts)
        lift = (positives - negatives * (base_rate / (1 - base_rate))) / (
            negatives + positives + TERM_PRIOR_DOCS
        )
        high_lift_idx = np.flatnonzero(lift > TERM_RATE_THRESHOLDS[0])
        high_lift_offsets = np.searchsorted(high_lift_idx, offsets)
        log_counts = (
            np.log1p(
                ragged.segment_sum(lift[high_lift_idx] > threshold, high_lift_offsets)
            )
            for threshold in TERM_RATE_THRESHOLDS
        )
        max_lift = ragged.segment_reduce(np.maximum, lift, offsets, np.float32)
        features.append(
            np.column_stack((np.ones(len(texts)), text_stats, max_lift, *log_counts))
        )
    return np.stack(features, axis=1)


def _overall_rate(counts: np.ndarray) -> float:
    negatives, positives = counts[:, -1].tolist()
    return (
        positives / (negatives + positives)
        if negatives and positives
        else MIN_DEFECT_RATE
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights by Newton's method, with a ridge penalty on standardised features. Feature 0 is the intercept."""
    weights = np.zeros(features.shape[1])
    if len(np.unique(labels)) < 2:
        weights[0] = math.log(MIN_DEFECT_RATE / (1 - MIN_DEFECT_RATE))
        return weights
    ridge = RIDGE_PENALTY * (features.var(axis=0) + 1e-4)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ candidate)).sum()
            + ridge @ candidate**2 / 2
        )

    while True:
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (predicted - labels) + ridge * weights
        step = np.linalg.solve(
            (features.T * (predicted * (1 - predicted))) @ features + np.diag(ridge),
            gradient,
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if gradient @ step < 1e-8:
            return weights


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))
