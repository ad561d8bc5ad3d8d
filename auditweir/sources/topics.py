"""Read and write topics: ordered logs of text records, stored in Kafka or as a folder of Parquet files.

A location is either `kafka://host:port[,host:port]/topic` or a path. Both are read with the `schemas.TOPIC`
schema, so operators are independent of the storage backend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct, try_element_at
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from auditweir import schemas
from auditweir.sources.appends import append_idempotent, is_append_committed

KAFKA_SCHEME = "kafka://"

# Maps each topic column to the corresponding Kafka connector column.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "msg_time": "timestamp",
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
}


def read_topic(
    spark: SparkSession, location: str, schema: str = schemas.TOPIC
) -> DataFrame:
    """Read all records currently in the topic, including keys and tombstones."""
    return _load(spark.read, location, schema)


def stream_topic(
    spark: SparkSession, location: str, schema: str = schemas.TOPIC, **options: object
) -> DataFrame:
    """Read the topic as a stream, starting from the earliest offset unless the job has a checkpoint."""
    return _load(spark.readStream.options(**options), location, schema)


def append_topic(df: DataFrame, location: str, idempotency_key: object) -> int:
    """Append records under an idempotency key unique to this write, and return the number written.

    Writes to a folder are committed once per idempotency key, so retrying after a crash adds no duplicates.
    Writes to Kafka are at-least-once.
    """
    if not location.startswith(KAFKA_SCHEME):
        return append_idempotent(df, location, idempotency_key)
    servers, topic = _parse_kafka_location(location)
    observation = Observation()
    observed_df = to_kafka(df).observe(observation, count("*").alias("rows"))
    observed_df.write.format("kafka").option("kafka.bootstrap.servers", servers).save(
        topic=topic
    )
    return observation.get["rows"]


def is_topic_append_committed(
    spark: SparkSession, location: str, idempotency_key: object
) -> bool:
    """Return whether `append_topic` would skip this idempotency key. Always False for Kafka, which does not track them."""
    return not location.startswith(KAFKA_SCHEME) and is_append_committed(
        spark, location, idempotency_key
    )


def topic_name(location: str) -> str:
    """Return the topic name, which is the last path segment of the location."""
    return location.rstrip("/").rsplit("/", 1)[-1]


def from_kafka(df: DataFrame, schema: str = schemas.TOPIC) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records. Columns with no Kafka equivalent come from headers."""

    def get_source_column(name: str) -> Column:
        if name in _KAFKA_COLUMNS:
            return col(_KAFKA_COLUMNS[name])
        return try_element_at(F.filter("headers", lambda h: h["key"] == name), lit(-1))[
            "value"
        ].cast("string")

    return df.select(
        *[
            get_source_column(f.name).try_cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(schema)
        ]
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Convert topic records to rows for Spark's Kafka sink. Kafka assigns the partition, offset and timestamp."""
    headers = [
        struct(lit(name), col(name).cast("string"))
        for name in df.columns
        if name not in _KAFKA_COLUMNS
    ]
    return df.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(*headers).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )


def _load(
    reader: DataFrameReader | DataStreamReader, location: str, schema: str
) -> DataFrame:
    if not location.startswith(KAFKA_SCHEME):
        return (
            reader.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(location)
        )
    servers, topic = _parse_kafka_location(location)
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers)
    return from_kafka(
        reader.options(
            subscribe=topic, startingOffsets="earliest", includeHeaders=True
        ).load(),
        schema,
    )


def _parse_kafka_location(location: str) -> tuple[str, str]:
    servers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {location}")
    return servers, topic
