"""SparkSession builder with defaults tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value for duplicate JSON object keys. By default the variant parser rejects such input.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # No job adds its own classes, and per-stream class loaders would recompile the same code for each stream.
    "spark.sql.artifact.isolation.enabled": "false",
    # The hops run the same plans in every micro-batch. A codegen cache of only 100 classes forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Plans are rendered for listeners at every adaptive execution step, and decoding produces large plans.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("auditweir").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
