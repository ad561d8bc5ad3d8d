"""Increase parallelism for inputs with too few partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def ensure_parallelism(scan: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition a plain scan across all cores if it has too few splits, such as a three-partition topic.

    Decoding or encoding a document costs far more than shuffling it. A scan that already has enough partitions is
    returned unchanged.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *partition_cols)
        if scan.rdd.getNumPartitions() * 2 <= parallelism
        else scan
    )
