"""DataFrame helpers that corpus operators use to distribute work to Spark tasks and aggregate the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from auditweir.llm import ragged

Model = TypeVar("Model")

# Tasks process this much text at a time, which bounds memory usage and keeps their arrays in the CPU cache.
CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256
VALUES_PER_BLOCK = 4096


def sanitized_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a getter for tasks that deserializes it once, on first use."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    cache: list[Model] = []

    def get_model() -> Model:
        if not cache:
            cache.append(cloudpickle.loads(broadcast.value))
        return cache[0]

    return get_model


def alias_passthrough_columns(docs: DataFrame, **inputs: Column) -> DataFrame:
    """Alias the caller's columns to avoid name collisions with an operator's, and append the named `inputs`."""
    return docs.select("*", *inputs.values()).toDF(
        *(f"_given{index}" for index in range(len(docs.columns))), *inputs
    )


def restore_passthrough_columns(
    df: DataFrame, docs: DataFrame, output_columns: Sequence[str]
) -> DataFrame:
    """Restore the aliased columns of `docs` and append `output_columns`, which replace any with the same name."""
    replaced = {name.lower() for name in output_columns}
    passthrough = [
        (index, name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in replaced
    ]
    return df.select(
        *(col(f"_given{index}").alias(name) for index, name in passthrough),
        *output_columns,
    )


def compute_columns(
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """Run `compute` as an Arrow UDF on chunks sized by the first input. It must return one array per `schema` field."""
    struct_type = StructType.fromDDL(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _chunk_slices(batch.field(0), portion_bytes):
                yield pa.StructArray.from_arrays(
                    compute(*batch[chunk].flatten()), struct_type.names
                )

    # Wrapping the UDF in a generator blocks predicate pushdown, which would evaluate it a second time.
    return inline(array(arrow_udf(compute_batches, struct_type)(struct(*inputs))))


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `compute` derives from `text`, without a shuffle."""
    passthrough_df = docs.drop(*StructType.fromDDL(schema).names)
    return passthrough_df.select(
        "*",
        compute_columns(compute, schema, sanitized_text(), portion_bytes=portion_bytes),
    )


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], portion_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks that each hold a bounded amount of `text`."""
    for batch in batches:
        for chunk in _chunk_slices(batch["text"], portion_bytes):
            yield batch[chunk]


def sum_vectors(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length `size` that `partition_fn` returns for each partition.

    The vectors are shuffled in blocks and summed incrementally, so only the total is collected to the driver.
    """
    schema = "start long, values binary"

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if nonzero_blocks := {
            start: values.tobytes() for start, values in blocks.items() if values.any()
        }:
            yield pa.record_batch(
                {"start": list(nonzero_blocks), "values": list(nonzero_blocks.values())}
            )

    def compute_partition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.asarray(partition_fn(batches), np.float64).ravel()
        starts = range(0, size, VALUES_PER_BLOCK)
        yield from serialize_blocks(
            {start: vector[start : start + VALUES_PER_BLOCK] for start in starts}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), batch["values"], strict=True
            ):
                blocks[start] = blocks.get(start, 0) + np.frombuffer(values.as_py())
        yield from serialize_blocks(blocks)

    total = np.zeros(size)
    for start, values in (
        df.mapInArrow(compute_partition_blocks, schema)
        .repartition("start")
        .mapInArrow(sum_blocks, schema)
        .collect()
    ):
        total[start : start + VALUES_PER_BLOCK] = np.frombuffer(values)
    return total


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1), so a retried task produces the same result."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def _chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    yield from ragged.chunk_slices(
        ragged.lengths_to_offsets(lengths.fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES),
        chunk_size,
    )
    # Workers are reused across stages, and Arrow's allocator would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()
