"""Multinomial naive Bayes over hashed text features, fitted from counts over all labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from auditweir.llm import ragged
from auditweir.llm.frames import iter_bounded_batches, sum_vectors, sanitized_text

# Together these limit the broadcast matrix to 64 MB.
BUCKET_BITS = 16
MAX_CLASSES = 256
BUCKETS = 1 << BUCKET_BITS

# Maps texts to sparse matrices with one row per text, each given as (bucket index per occurrence, row offsets).
Featurizer = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: sorted `classes`, their log-priors, and the per-class log-probability of each bucket."""

    classes: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(
        self, matrices: Iterable[tuple[np.ndarray, np.ndarray]], num_texts: int
    ) -> np.ndarray:
        """Return the class probabilities for each text. A text with no features gets the priors."""
        scores = np.tile(self.log_priors, (num_texts, 1))
        for buckets, offsets in matrices:
            for class_idx, log_probs in enumerate(self.log_probabilities):
                scores[:, class_idx] += ragged.segment_sum(
                    log_probs.take(buckets), offsets
                )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_naive_bayes(
    docs: DataFrame, label_col: str, featurizer: Featurizer, smoothing: float = 0.1
) -> NaiveBayes:
    """Fit a model on the rows where `label_col` is not null. If there are none, the model has no classes.

    Each task aggregates its rows into a single count matrix, so class imbalance does not cause skew.
    """
    labelled_df = docs.select(
        col(label_col).cast("string").alias("label"), sanitized_text()
    ).dropna(subset="label")
    class_counts = dict(
        sorted(labelled_df.groupBy("label").count().take(MAX_CLASSES + 1))
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    classes = list(class_counts)
    matrix_size = len(classes) * BUCKETS

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(matrix_size)
        for batch in iter_bounded_batches(batches):
            row_starts = (
                pc.index_in(batch["label"], pa.array(classes))
                .to_numpy()
                .astype(np.int64)
                * BUCKETS
            )
            for buckets, offsets in featurizer(batch["text"]):
                np.add.at(
                    counts, np.repeat(row_starts, np.diff(offsets)) + buckets, 1.0
                )
        return counts

    counts = sum_vectors(labelled_df, count_features, matrix_size).reshape(-1, BUCKETS)
    seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * max(seen.sum(), 1)
    # Zero out buckets unseen in training, which would otherwise bias predictions toward the smallest class.
    log_probabilities = np.log((counts + smoothing) / totals) * seen
    priors = np.array(list(class_counts.values())) / max(sum(class_counts.values()), 1)
    return NaiveBayes(classes, np.log(priors), log_probabilities.astype(np.float32))
