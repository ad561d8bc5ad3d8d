"""Read API server audit logs as numbered lines: `log_file`, `line_no`, `line_text`.

The source is either a Parquet table of collected lines or a directory of rotated text files. Spark reads each
file once, so the directory must contain only closed files. Files can be any size: each split is read by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from auditweir import schemas
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import materialize

FORMATS = ("parquet", "text")


def read_audit_log(
    spark: SparkSession, path: str, log_format: str = "parquet"
) -> DataFrame:
    """Read all log lines collected so far, including duplicates."""
    lines = _load(spark.read, path, log_format)
    return number_lines(lines)[0] if log_format == "text" else lines


def stream_audit_log(
    spark: SparkSession, path: str, log_format: str = "parquet", **options: object
) -> DataFrame:
    """Stream log lines as files arrive. For text logs, each micro-batch must still be passed to `number_lines`."""
    return _load(spark.readStream.options(**options), path, log_format)


def number_lines(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numbered lines of a text file scan, and each `log_file` with its `file_size` at read time.

    Each task assigns consecutive IDs, and cumulative line counts per split convert them to line numbers. The lines
    are materialized between these steps because a second scan might split the files differently.
    """
    lines = materialize(raw_lines.withColumn("serial", monotonically_increasing_id()))
    split_keys = ["log_file", "file_size", "split"]
    split_stats = lines.groupBy(split_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("lines").over(
        Window.partitionBy("log_file").orderBy("split")
    )
    split_offsets = Lookup.of(
        split_stats.select(*split_keys, (cumulative_count - col("last")).alias("shift"))
    )
    lines_with_offsets = split_offsets.join(lines, split_keys, "inner")
    files = split_offsets.rows.select("log_file", "file_size").distinct()
    return (
        lines_with_offsets.selectExpr(
            "log_file", "serial + shift AS line_no", "line_text"
        ),
        files,
    )


def require_unchanged(files: DataFrame, path: str) -> None:
    """Raise if a `log_file` still exists but its size differs from the `file_size` recorded at read time."""
    current_files = (
        files.sparkSession.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    sizes = files.join(
        current_files.selectExpr("_metadata.file_path AS log_file", "length"),
        "log_file",
    )
    if changed := sizes.filter("length != file_size").first():
        raise RuntimeError(
            f"{changed['log_file']} has changed since it was shipped, and its new lines would be lost. Ship only "
            "closed files, and give this one a new name once it is closed."
        )


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, log_format: str
) -> DataFrame:
    if log_format not in FORMATS:
        raise ValueError(f"log_format must be one of {FORMATS}, got {log_format!r}")
    reader = reader.option("recursiveFileLookup", "true")
    if log_format == "parquet":
        return reader.schema(schemas.AUDIT_LOG).parquet(path)
    return reader.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("log_file"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split"),
        expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
        ),
    )
