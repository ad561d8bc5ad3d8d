"""Batch jobs on topics and the event store, addressed by path. They add files, and never overwrite or delete any."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from auditweir import schemas
from auditweir.functions.json_text import decode
from auditweir.operators import allowlist as changelog
from auditweir.operators import documents, shipping
from auditweir.operators.approval import (
    Policy,
    find_unapproved_execs,
    backfill_missing_stamps,
)
from auditweir.operators.normalize import get_rejected_records
from auditweir.plans.spread import ensure_parallelism
from auditweir.sources.appends import write_atomic
from auditweir.sources.store import EventStore, read_store
from auditweir.sources.topics import read_topic

# About 10 MB of typical documents, which a search cluster accepts in one bulk call.
REQUESTS_PER_BULK_FILE = 8000

# About 50 MB of text. Gzip files are not splittable, so a task starts a new file after this many documents.
DOCUMENTS_PER_GZIP_FILE = 50_000


def hunt(
    spark: SparkSession,
    raw_topic: str,
    allowlist: str,
    default_cluster: str | None = None,
    policy: Policy = Policy.GROUP,
) -> DataFrame:
    """Find unapproved pod execs in the raw topic, with the user and command of each."""
    active_keys_df = changelog.get_active_keys(
        read_topic(spark, allowlist, schemas.CHANGELOG)
    )
    return find_unapproved_execs(
        ensure_parallelism(read_topic(spark, raw_topic), schemas.POSITION_COLUMNS),
        active_keys_df,
        default_cluster,
        policy,
    )


def compact_allowlist(spark: SparkSession, allowlist: str, target: str) -> DataFrame:
    """Atomically write a compacted copy of the changelog, keeping the latest record for each key."""
    return write_atomic(
        changelog.compact_changelog(read_topic(spark, allowlist, schemas.CHANGELOG)),
        target,
    )


def expire(
    spark: SparkSession,
    raw_topic: str,
    target: str,
    now: datetime | None = None,
    retention: timedelta = shipping.RAW_RETENTION,
) -> DataFrame:
    """Write the retained records as a new topic, and report expired and retained records per partition."""
    records_df = read_topic(spark, raw_topic, schemas.TRACED_TOPIC)
    is_retained = shipping.is_retained(records_df, now, retention)
    write_atomic(records_df.filter(is_retained), target)
    return shipping.build_retention_report(records_df, is_retained)


def expired_files(
    spark: SparkSession,
    raw_topic: str,
    now: datetime | None = None,
    retention: timedelta = shipping.RAW_RETENTION,
) -> DataFrame:
    """List the files in a topic directory that contain only expired records.

    Deleting them enforces retention without rewriting any data, and saved positions stay valid.
    """
    records_df = read_topic(spark, raw_topic)
    retained_count = count_if(shipping.is_retained(records_df, now, retention))
    file_counts_df = records_df.groupBy("_metadata.file_path").agg(
        count("*").alias("records"), retained_count.alias("retained")
    )
    return file_counts_df.filter("retained = 0").drop("retained")


def quarantine(spark: SparkSession, raw_topic: str, target: str) -> DataFrame:
    """Write every raw record that the mapping rejects to a table, with its position and rejection reason."""
    return write_atomic(
        get_rejected_records(
            ensure_parallelism(read_topic(spark, raw_topic), schemas.POSITION_COLUMNS)
        ),
        target,
    )


def import_store(spark: SparkSession, source: str, store: str) -> None:
    """Create a new event store from a Parquet table of documents, or from another store."""
    EventStore(spark, store).import_documents(read_store(spark, source))


def backfill_stamps(
    spark: SparkSession, store: str, allowlist: str, policy: Policy = Policy.GROUP
) -> DataFrame:
    """Backfill missing approval stamps from the point-in-time allowlist, and return the updated execs.

    Searches for unapproved execs skip those without a stamp. Existing stamps are unchanged. The changelog must cover
    the time of the execs: compaction drops grants that were later revoked or renewed.
    """
    changes_df = changelog.changes(read_topic(spark, allowlist, schemas.CHANGELOG))
    return EventStore(spark, store).amend(
        lambda stored_df: backfill_missing_stamps(stored_df, changes_df, policy)
    )


def settle_store(spark: SparkSession, store: str) -> None:
    """Compact the store's pending writes into its data files now, so that queries avoid a merge on read."""
    EventStore(spark, store).table.settle()


def export_store(
    spark: SparkSession, store: str, target: str, gzip: bool = False
) -> None:
    """Export the store as a directory of nested ECS JSON lines, for another search system.

    Every line repeats all field names, so `gzip` compresses the files to about a tenth of their size.
    """
    documents_df = read_store(spark, store)
    # With writes pending, counting the splits would run the whole merge an extra time.
    if EventStore(spark, store).table.is_settled():
        documents_df = ensure_parallelism(documents_df, ["row_id"])
    options = (
        {"compression": "gzip", "maxRecordsPerFile": DOCUMENTS_PER_GZIP_FILE}
        if gzip
        else {}
    )
    documents.to_export_rows(documents_df).select("document").write.options(
        **options
    ).text(target)


def read_export(spark: SparkSession, export: str, *leaves: str) -> DataFrame:
    """Read each `document` written by `export_store`, and decode the named leaf fields into columns."""
    lines_df = spark.read.text(export).toDF("document")
    return decode(
        lines_df, "document", {name: documents.ALL_FIELDS[name] for name in leaves}
    ).drop("json_form")


def export_bulk(spark: SparkSession, store: str, index: str, target: str) -> None:
    """Export the store as request files for a search cluster's `_bulk` API, keyed by `row_id`."""
    requests_df = documents.build_bulk_requests(read_store(spark, store), index)
    requests_df.select("request").write.option(
        "maxRecordsPerFile", REQUESTS_PER_BULK_FILE
    ).text(target)
