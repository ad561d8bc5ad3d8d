"""The searchable event store: one row per `row_id`, partitioned by the event's UTC day."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from auditweir import schemas
from auditweir.functions.times import utc_date
from auditweir.plans.ordered import get_latest_per_key
from auditweir.plans.scratch import materialize_with_stats
from auditweir.plans.spread import ensure_parallelism
from auditweir.sources.keyed_table import BatchId, KeyedTable

# Ordering columns for deduplicating documents within a load, most significant first: the source log line,
# if known, and then the record's position in the topic.
_SOURCE_ORDER_TYPES = {
    "log_file": "string",
    "line_no": "bigint",
    "msg_time": "timestamp",
    "msg_partition": "int",
    "msg_offset": "bigint",
}

# Separates the stream ID from the cutoff timestamp in a replay's stream name.
_UNTIL_SEPARATOR = "-until-"


class EventStore:
    """Stores documents by upserting on `row_id`, so retries and replays never double-count an event.

    A load is everything that one stream writes, across restarts. Within a load, the latest document in source
    order is kept, regardless of which batch it arrives in. A load that started later takes precedence over earlier
    ones. A replay takes precedence only up to its cutoff, the timestamp of the newest record it covers: in-flight
    documents from an old mapping cannot overwrite it, but documents written after the cutoff do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            ["row_id"],
            ["load_no", *_SOURCE_ORDER_TYPES],
            "event_day",
            tier="precedence",
        )

    def read(self, *columns: str) -> DataFrame:
        """Read the documents with their `event_day`, `load_no` (0 if imported) and source record's `msg_time`.

        Passing `columns` prunes the others before the shuffle that merges pending writes. A later `select` does not.
        """
        df = self.table.read(columns=columns)
        return df.select(
            *(columns or [*_document_columns(df), "event_day", "load_no", "msg_time"])
        )

    def import_documents(self, documents_df: DataFrame) -> None:
        """Initialize a new store from existing documents, which must be unique by `row_id`."""
        if self.table.exists():
            raise FileExistsError("documents can only be imported into a new store")
        imported_df = _with_source_order(
            documents_df.select(*_document_columns(documents_df))
        )
        self.table.overwrite(
            ensure_parallelism(_with_load_order(imported_df, 0, []), ["event_day"])
        )

    def upsert(
        self,
        documents_df: DataFrame,
        batch: BatchId,
        cutoff: int | None = None,
        **metrics: Column,
    ) -> dict:
        """Deduplicate and upsert one batch of a load. Replays pass their `cutoff` in epoch microseconds.

        Rows with a null `row_id` are dropped. Returns the number of `rows` stored and each metric's sum over all
        input rows. These are observed in the write stage, so task retries are not double-counted.
        """
        batch = (
            batch
            if cutoff is None
            else BatchId(f"{batch.stream}{_UNTIL_SEPARATOR}{cutoff}", batch.number)
        )
        streams = self.table.streams()
        load_no = [*streams, batch.stream].index(batch.stream) + 1
        source_df = _with_source_order(
            documents_df,
            *[metric.alias(f"_{name}") for name, metric in metrics.items()],
        )
        latest_df = get_latest_per_key(
            source_df,
            ["row_id"],
            list(_SOURCE_ORDER_TYPES),
            *[F.sum(f"_{name}").alias(name) for name in metrics],
        )
        metric_sums = [zeroifnull(F.sum(name)).alias(name) for name in metrics]
        observation = Observation()
        latest_df = latest_df.observe(
            observation, count("row_id").alias("rows"), *metric_sums
        ).filter("row_id IS NOT NULL")
        self.table.upsert(
            _with_load_order(_with_source_order(latest_df), load_no, streams[load_no:]),
            batch,
        )
        return observation.get

    def amend(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Upsert and return the documents that `transform` selects and updates.

        Updated documents keep their precedence, so a later redelivery in the same load, or a replay, still overwrites
        them. Imported documents are promoted above the import but below every load, so reads need not compare them
        with the imported rows.
        """
        updated_df, stats = materialize_with_stats(transform(self.table.read()))
        if stats["rows"]:
            self.table.upsert(
                updated_df.withColumn("precedence", greatest("precedence", lit(1)))
            )
        return updated_df.select(*schemas.STORE_COLUMNS)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from an `EventStore` or from a plain Parquet export of one."""
    store = EventStore(spark, path)
    return (
        store.read()
        if store.table.exists()
        else spark.read.schema(schemas.EVENT_STORE).parquet(path)
    )


def _document_columns(df: DataFrame) -> list[str]:
    return [
        *schemas.STORE_COLUMNS,
        *[name for name in schemas.OPTIONAL_STORE_COLUMNS if name in df.columns],
    ]


def _with_source_order(df: DataFrame, *extra_columns: Column) -> DataFrame:
    input_columns = df.columns
    order_columns = [
        name if name in input_columns else lit(None).cast(dtype).alias(name)
        for name, dtype in _SOURCE_ORDER_TYPES.items()
    ]
    return df.select(*_document_columns(df), *order_columns, *extra_columns)


def _with_load_order(
    df: DataFrame, load_no: int, later_streams: Sequence[str]
) -> DataFrame:
    """Add the `precedence`, `load_no` and `event_day` columns.

    A document takes its load's precedence, unless it is newer than a later replay's cutoff. In that case it ranks
    just above the last such replay.
    """
    precedence = lit(2 * load_no)
    for later_load_no, stream in enumerate(later_streams, load_no + 1):
        if cutoff := stream.partition(_UNTIL_SEPARATOR)[2]:
            precedence = when(
                unix_micros("msg_time") > int(cutoff), 2 * later_load_no + 1
            ).otherwise(precedence)
    event_day = utc_date(col("event_time"))
    return df.withColumns(
        {"precedence": precedence, "load_no": lit(load_no), "event_day": event_day}
    )
