"""Convert ECS documents between flat columns, nested structs, JSON lines and store rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    try_parse_json,
    unhex,
    when,
)

from auditweir.functions.json_layout import minify, leaf_count, set_paths
from auditweir.functions.json_text import decode, build_nested_struct, set_json_values
from auditweir.functions.times import format_time, parse_time
from auditweir.plans.ordered import get_latest_per_key
from auditweir.schemas import DOCUMENT_FIELDS, STAMP_FIELDS, WRITE_ORDER_COLUMNS

ALL_FIELDS = {**DOCUMENT_FIELDS, **STAMP_FIELDS}

# Envelope metadata added by a consumer. It must not be written to the store.
TRANSPORT_KEYS = ("date", "topic", "error", "key")

# Leaf fields that are stored as timestamps and serialized with microsecond precision.
_PRECISE_TIMES = ("event_start", "event_end", "event_ingested")


def parse_envelopes(
    records: DataFrame, leaves: Sequence[str] = tuple(ALL_FIELDS)
) -> DataFrame:
    """Parse ECS topic records, adding the transport keys and a `payload` struct of the requested leaf fields.

    If a value is not a JSON object, its payload is null and `error` reports what was found instead.
    """
    decoded = decode(records, "msg_value", {name: ALL_FIELDS[name] for name in leaves})
    return decoded.selectExpr(
        *records.columns,
        "msg_time AS date",
        "msg_key AS key",
        "nullif(json_form, 'object') AS error",
        f"if(json_form = 'object', struct({', '.join(leaves)}), NULL) AS payload",
    )


def flatten_payload(envelopes: DataFrame) -> DataFrame:
    """Flatten the `payload` struct into top-level columns."""
    return envelopes.select("*", "payload.*").drop("payload")


def drop_transport_keys(flattened: DataFrame) -> DataFrame:
    """Drop the envelope metadata, keeping the document and its record's position."""
    return flattened.drop(*TRANSPORT_KEYS)


def topic_documents(records: DataFrame, *leaves: str) -> DataFrame:
    """Return the ECS topic records that contain a document, with `row_id` and the requested leaf fields as columns."""
    flattened = flatten_payload(
        parse_envelopes(records, list(dict.fromkeys(["row_id", *leaves])))
    )
    return drop_transport_keys(flattened).filter("row_id IS NOT NULL")


def document_time() -> Column:
    """Parse a document's `@timestamp`, returning null if it is invalid."""
    return parse_time(col("timestamp_text"))


def dedupe(documents: DataFrame) -> DataFrame:
    """Deduplicate by `row_id`, keeping the last written document with counts of `copies` and distinct `versions`.

    Raw values are compared by SHA-256 hash to avoid shuffling the full text.
    """
    hashed = documents.withColumn("msg_value", unhex(sha2("msg_value", 256)))
    versions = get_latest_per_key(
        hashed,
        ["row_id", "msg_value"],
        WRITE_ORDER_COLUMNS,
        count("*").alias("repeats"),
    ).drop("msg_value")
    totals = F.sum("repeats").alias("copies"), count("*").alias("versions")
    return get_latest_per_key(versions, ["row_id"], WRITE_ORDER_COLUMNS, *totals).drop(
        "repeats"
    )


def nest_documents(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Nest flat documents under their eight top-level ECS keys, preceded by `passthrough_cols`."""
    return documents.select(
        *passthrough_cols, _document(_stamp_columns(documents)).alias("document")
    ).select(*passthrough_cols, "document.*")


def to_json_line(documents: DataFrame) -> Column:
    """Serialize each flat document as one line of JSON. Null leaf fields are included, but null stamps are omitted."""
    stamp_cols = _stamp_columns(documents)
    line = to_json(_document([]), {"ignoreNullFields": "false"})
    for size in range(1, len(stamp_cols) + 1):
        for subset in combinations(stamp_cols, size):
            all_non_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in subset))
            line = when(
                all_non_null, to_json(_document(subset), {"ignoreNullFields": "false"})
            ).otherwise(line)
    return line


def to_store_rows(documents: DataFrame) -> DataFrame:
    """Parse the time strings of flat documents into the store's timestamp columns."""
    timestamps = {
        name: parse_time(col(name))
        for name in _PRECISE_TIMES
        if name in documents.columns
    }
    if "event_time" not in documents.columns:
        timestamps["event_time"] = document_time()
    return documents.withColumns(timestamps)


def to_export_rows(store: DataFrame) -> DataFrame:
    """Return each stored row's `row_id`, its `document` as a line of JSON, and that document's `leaf_count`.

    A document produced by a field map is exported as stored, but with its current `approved_exec` value.
    """
    formatted_times = {
        name: format_time(col(name), 6)
        for name in _PRECISE_TIMES
        if name in store.columns
    }
    flat_docs = store.withColumns(
        {"timestamp_text": format_time(col("event_time"), 3), **formatted_times}
    )
    if "mapped_document" not in store.columns:
        return flat_docs.select(
            "row_id",
            to_json_line(flat_docs).alias("document"),
            standard_leaf_count(flat_docs).alias("leaf_count"),
        )
    is_mapped = isnotnull("mapped_document")
    path = STAMP_FIELDS["approved_exec"].path
    is_parsable = try_parse_json("mapped_document").isNotNull()
    patched_json = expr(
        set_paths(minify("mapped_document"), [(path, "to_json(stamp)")])
    )
    restamped = when(
        is_parsable, set_json_values("mapped_document", [(path, "stamp")])
    ).otherwise(patched_json)
    serialized = flat_docs.withColumn(
        "stamp", col("approved_exec").cast("variant")
    ).withColumn(
        "document",
        when(is_mapped, coalesce(restamped, "mapped_document")).otherwise(
            to_json_line(flat_docs)
        ),
    )
    num_leaves = when(is_mapped, expr(leaf_count("document"))).otherwise(
        standard_leaf_count(flat_docs)
    )
    return serialized.select("row_id", "document", num_leaves.alias("leaf_count"))


def standard_leaf_count(documents: DataFrame) -> Column:
    """Count the leaf fields that `to_json_line` writes: all required fields plus any non-null stamps."""
    return sum(
        (isnotnull(name).cast("int") for name in _stamp_columns(documents)),
        lit(len(DOCUMENT_FIELDS)),
    )


def build_bulk_requests(store: DataFrame, index: str) -> DataFrame:
    """Return each stored row's `row_id` and its two-line `request` for the Elasticsearch or OpenSearch `_bulk` API.

    The `row_id` is the document's `_id`, so requests are idempotent: resending overwrites instead of duplicating.
    """
    action = struct(
        struct(lit(index).alias("_index"), col("row_id").alias("_id")).alias("index")
    )
    return to_export_rows(store).select(
        "row_id", concat_ws("\n", to_json(action), "document").alias("request")
    )


def _stamp_columns(documents: DataFrame) -> list[str]:
    return [name for name in STAMP_FIELDS if name in documents.columns]


def _document(stamp_cols: Sequence[str]) -> Column:
    return build_nested_struct(
        {name: ALL_FIELDS[name].path for name in [*DOCUMENT_FIELDS, *stamp_cols]}
    )
