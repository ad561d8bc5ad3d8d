"""Data quality checks for the input and output of the ECS mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    json_object_keys,
    lit,
    map_entries,
    max_by,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from auditweir.functions import ecs
from auditweir.functions.checks import matching_condition_names
from auditweir.functions.json_layout import (
    member_value,
    member_key,
    extract_structural_tokens,
    type_of,
)
from auditweir.functions.json_text import decode_members, json_type, schema_digest
from auditweir.functions.times import utc_date
from auditweir.operators.documents import (
    parse_envelopes,
    flatten_payload,
    topic_documents,
)
from auditweir.operators.normalize import audit_events
from auditweir.plans.joins import Lookup, join_null_safe, json_bytes
from auditweir.plans.key_sets import KeySet
from auditweir.plans.scratch import materialize, materialize_with_stats
from auditweir.schemas import (
    DOCUMENT_FIELDS,
    DOCUMENT_SECTIONS,
    POSITION_COLUMNS,
    WRITE_ORDER_COLUMNS,
)

# Nesting levels that `profile_fields` expands per Spark job. More deeply nested events need additional jobs.
LEVELS_PER_PASS = 6

# Upper bound on the size of a record's partition and offset when serialized as JSON.
_POSITION_BYTES = 64


def validate_documents(records: DataFrame) -> DataFrame:
    """Validate ECS topic records against the mapping rules, returning one row per record and failed check."""
    fields = [
        "row_id",
        "event_id",
        "stage",
        "timestamp_text",
        "stage_timestamp_raw",
        "subresource",
        "approved_exec",
    ]
    raw_time = col("stage_timestamp_raw")
    millis_pattern = r"(\.\d{3})\d*Z\z"
    sections = array_sort(array_distinct(json_object_keys("msg_value")))
    checks = {
        "shape": sections != lit(sorted(DOCUMENT_SECTIONS)),
        "row_id": ~col("row_id").eqNullSafe(ecs.row_id(col("event_id"), col("stage"))),
        "timestamp": raw_time.rlike(millis_pattern)
        & ~col("timestamp_text").eqNullSafe(
            regexp_replace(raw_time, millis_pattern, "$1Z")
        ),
        "stray_stamp": col("approved_exec").isNotNull()
        & ~ecs.is_exec().eqNullSafe(True),
    }
    failed = when(col("error").isNotNull(), lit(["unreadable"])).otherwise(
        matching_condition_names(checks)
    )
    return flatten_payload(parse_envelopes(records, fields)).select(
        *POSITION_COLUMNS, explode(failed).alias("failed_check")
    )


def diff_raw_and_documents(raw_records: DataFrame, ecs_records: DataFrame) -> DataFrame:
    """Compare each published document with the current mapping's output for its raw event, by `row_id`.

    The initial comparison shuffles record positions and SHA-256 digests. Fields are fetched only for mismatches.
    """
    sources = {
        "expected": (raw_records, audit_events),
        "published": (ecs_records, topic_documents),
    }
    document = struct(*DOCUMENT_FIELDS)
    is_changed = col("status") == "changed"
    pairs, stats = materialize_with_stats(
        compare_digests(raw_records, ecs_records), changed=count_if(is_changed)
    )

    def fetch_changed(side: str) -> DataFrame:
        records, read = sources[side]
        positions = pairs.filter(is_changed).select(f"{side}.*")
        changed_keys = KeySet.sized(
            positions,
            POSITION_COLUMNS,
            stats["changed"],
            stats["changed"] * _POSITION_BYTES,
        )
        return read(changed_keys.among(records), *DOCUMENT_FIELDS).select(
            "row_id", document.alias(side)
        )

    field_diffs = {
        field.dotted: expr(f"NOT expected.{name} <=> published.{name}")
        for name, field in DOCUMENT_FIELDS.items()
    }
    changed_fields = array_join(
        array_sort(matching_condition_names(field_diffs)), ","
    ).alias("changed_fields")
    changed = (
        fetch_changed("expected")
        .join(fetch_changed("published"), "row_id")
        .withColumn("status", lit("changed"))
    )
    others = pairs.filter(~is_changed).selectExpr(
        "row_id", "status", "string(NULL) AS changed_fields"
    )
    return others.unionByName(changed.select("row_id", "status", changed_fields))


def compare_digests(raw_records: DataFrame, ecs_records: DataFrame) -> DataFrame:
    """Return the `status` of each `row_id`, plus the `expected` and `published` record positions if changed."""
    digest = unhex(sha2(to_json(struct(*DOCUMENT_FIELDS)), 256)).alias("digest")
    record = struct(*WRITE_ORDER_COLUMNS, digest)
    raw = audit_events(raw_records, *DOCUMENT_FIELDS).select(
        "row_id", record.alias("expected")
    )
    published = topic_documents(ecs_records, *DOCUMENT_FIELDS).select(
        "row_id", record.alias("published")
    )
    sides = ("expected", "published")
    combined = raw.unionByName(published, allowMissingColumns=True)
    pairs = combined.groupBy("row_id").agg(*[F.max(side).alias(side) for side in sides])
    status = (
        when(col("published").isNull(), "missing")
        .when(col("expected").isNull(), "extra")
        .when(col("expected.digest") == col("published.digest"), "match")
        .otherwise("changed")
    )
    positions = [
        when(status == "changed", col(side).dropFields("digest")).alias(side)
        for side in sides
    ]
    return pairs.select("row_id", status.alias("status"), *positions)


def trace_delivery(
    raw_records: DataFrame, ecs_records: DataFrame, store: DataFrame
) -> DataFrame:
    """Report the furthest hop of each in-flight event. The store is filtered to these events without a shuffle."""
    raw = audit_events(raw_records, "row_id").selectExpr(
        "row_id", "msg_time AS raw_time"
    )
    published = topic_documents(ecs_records).selectExpr(
        "row_id", "msg_time AS ecs_time"
    )
    combined = raw.unionByName(published, allowMissingColumns=True)
    in_flight = combined.groupBy("row_id").agg(
        count("raw_time").alias("raw_copies"),
        count("ecs_time").alias("ecs_copies"),
        (unix_micros(F.min("ecs_time")) - unix_micros(F.min("raw_time"))).alias(
            "transform_micros"
        ),
    )
    in_flight, stats = materialize_with_stats(in_flight, bytes=json_bytes("row_id"))
    stored = KeySet.sized(in_flight, ["row_id"], stats["rows"], stats["bytes"]).among(
        store.select("row_id")
    )
    return in_flight.join(
        stored.withColumn("stored", lit(True)), "row_id", "left"
    ).selectExpr(
        "row_id",
        "raw_copies",
        "ecs_copies",
        "stored IS NOT NULL AS in_store",
        "CASE WHEN stored THEN 'store' WHEN ecs_copies > 0 THEN 'ecs' ELSE 'raw' END AS furthest_hop",
        "transform_micros",
    )


def count_missing_stages(store: DataFrame) -> DataFrame:
    """Count successful long-running requests that are missing their start or end event, per cluster and day.

    A request `without_end` may still be open, but one `without_start` has definitely lost an event. `loss_share`
    is therefore computed over ended requests, and estimates the fraction of events that never reach the store.
    """
    started = col("started")
    ended = col("ended")
    stage = col("stage")
    requests = (
        store.filter(
            ecs.is_long_running()
            & ecs.succeeded()
            & stage.isin(ecs.STARTED, ecs.COMPLETE, ecs.PANIC)
        )
        .filter("event_id IS NOT NULL")
        .groupBy("cluster_name", "event_id")
        .agg(
            utc_date(F.min("event_start")).alias("event_day"),
            bool_or(stage == ecs.STARTED).alias("started"),
            bool_or(stage != ecs.STARTED).alias("ended"),
        )
    )
    return requests.groupBy("cluster_name", "event_day").agg(
        count("*").alias("requests"),
        count_if(~started).alias("without_start"),
        count_if(~ended).alias("without_end"),
        try_divide(count_if(~started), count_if(ended)).alias("loss_share"),
    )


def row_id_collisions(records: DataFrame) -> DataFrame:
    """Find `row_id`s shared by distinct events, which would overwrite each other in the store."""
    identity_columns = [
        "event_start",
        "stage_timestamp_raw",
        "request_uri",
        "user_name",
        "cluster_name",
    ]
    events = audit_events(records, "row_id", *identity_columns)
    distinct_events = events.groupBy("row_id", *identity_columns).agg(
        count("*").alias("records"),
        F.min("msg_time").alias("first_written"),
        F.max("msg_time").alias("last_written"),
    )
    row_id_stats = distinct_events.groupBy("row_id").agg(
        F.sum("records").alias("records"),
        count("*").alias("distinct_events"),
        count_distinct("user_name").alias("users"),
        F.min("first_written").alias("first_written"),
        F.max("last_written").alias("last_written"),
    )
    return row_id_stats.filter("distinct_events > 1")


def profile_fields(records: DataFrame) -> DataFrame:
    """List every event field path with its JSON types, and flag types that would conflict in a store.

    Events with the same schema have the same paths, so only one representative per schema is traversed, to any
    depth. Events that exceed the parser's limits are processed as text instead.
    """
    decoded = decode_members(records, "msg_value", {"kind": ("kind",), "value": ()})
    events = decoded.filter(col("kind").try_cast("string") == "Event")
    text = col("originals")[1]
    digest = coalesce(
        unhex(sha2(text, 256)), schema_digest(col("value"), col("msg_value"))
    )
    sample = struct(
        when(text.isNull(), col("value")).alias("value"), text.alias("text")
    )
    schemas = events.groupBy(digest.alias("shape")).agg(
        count("*").alias("events"), any_value(sample).alias("one")
    )
    roots = schemas.selectExpr(
        "shape",
        "events",
        "one.*",
        "string(NULL) AS field_path",
        "'object' AS json_type",
    )
    roots, totals = materialize_with_stats(
        roots, events=F.sum("events"), objects=count("value"), texts=count("text")
    )
    expanded = roots.drop("text")
    pending_objects = totals["objects"]
    while pending_objects:
        for _ in range(LEVELS_PER_PASS):
            expanded = _expand_nested_objects(expanded)
        expanded, stats = materialize_with_stats(expanded, objects=count("value"))
        pending_objects = stats["objects"]

    members = expanded.drop("value").filter("field_path IS NOT NULL")
    if totals["texts"]:
        members = members.unionByName(
            _extract_field_paths(roots.filter("text IS NOT NULL"))
        )
    paths = members.distinct().groupBy("field_path", "json_type")
    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("field_path")
    )
    return paths.agg(F.sum("events").alias("events")).withColumns(
        {
            "event_share": col("events") / (totals["events"] or 1),
            "conflicting": type_count > 1,
        }
    )


def sample_by_shape(
    records: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample raw events uniformly, stratified by request shape, as regression cases for the mapping.

    Records are ranked by a hash of the seed and their position, so the sample is independent of input partitioning.
    Spark keeps only each task's top-ranked rows before the shuffle, and payloads are fetched only for sampled rows.
    """
    strata = ["stage", "verb", "resource_type", "subresource"]
    events = materialize(
        audit_events(records, *strata).select(*POSITION_COLUMNS, *strata)
    )
    hash_window = Window.partitionBy(*strata).orderBy(
        xxhash64(lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS
    )
    sampled = events.withColumn("place", row_number().over(hash_window)).filter(
        col("place") <= per_stratum
    )
    with_sizes = join_null_safe(
        sampled, events.groupBy(*strata).agg(count("*").alias("stratum_size")), strata
    )
    payloads = records.select(*POSITION_COLUMNS, "msg_value")
    return (
        Lookup.of(with_sizes)
        .join(payloads, POSITION_COLUMNS, "inner")
        .select(*POSITION_COLUMNS, *strata, "stratum_size", "msg_value")
    )


def _extract_field_paths(roots: DataFrame) -> DataFrame:
    """Extract the path and type of every member of the compact JSON in `text`, at any depth outside arrays.

    Uses pointer jumping: each pass joins a member to the parent (`owner`) of its partial path, doubling the path
    length. Members inside an array, or under a key overridden by a later duplicate, match no parent and are dropped.
    """
    tokens = roots.select(
        "shape",
        "events",
        posexplode(expr(extract_structural_tokens("text"))).alias("place", "mark"),
    )
    opens, closes = (
        substring("mark", -1, 1).isin(*brackets).cast("int")
        for brackets in ("[{", "]}")
    )
    depth = (
        F.sum(opens - closes).over(Window.partitionBy("shape").orderBy("place")) - opens
    )
    # Duplicate each token that opens an object or array at the next depth, where it precedes its members.
    with_depth = tokens.withColumn("level", depth).withColumn(
        "inside", explode(sequence(lit(0), opens))
    )
    depth_window = Window.partitionBy("shape", col("level") + col("inside")).orderBy(
        "place"
    )
    with_parent = with_depth.withColumn(
        "owner", expr("max(place * inside)").over(depth_window)
    ).filter("inside = 0")
    keyed = with_parent.withColumns(
        {
            "field_path": expr(member_key("mark")),
            "json_type": expr(type_of(member_value("mark"))),
        }
    )
    by_key = keyed.filter("field_path IS NOT NULL").groupBy(
        "shape", "events", "owner", "field_path"
    )
    members = by_key.agg(
        F.max("place").alias("place"), max_by("json_type", "place").alias("json_type")
    )
    while True:
        members, stats = materialize_with_stats(
            members, partial=count_if(col("owner") > 0)
        )
        if not stats["partial"]:
            return members.drop("owner", "place")
        parents = members.selectExpr(
            "shape", "place AS owner", "owner AS next_owner", "field_path AS prefix"
        )
        updates = {
            "field_path": concat_ws(".", "prefix", "field_path"),
            "owner": col("next_owner"),
        }
        extended = (
            members.join(parents, ["shape", "owner"])
            .withColumns(updates)
            .drop("next_owner", "prefix")
        )
        members = members.filter("owner = 0").unionByName(extended)


def _expand_nested_objects(members: DataFrame) -> DataFrame:
    """Expand each object with a non-null `value` by one level. Only newly added child objects retain a `value`."""

    def build_member(path: Column, value_type: Column, value: Column) -> Column:
        return struct(
            path.alias("field_path"),
            value_type.alias("json_type"),
            value.alias("value"),
        )

    def build_child(entry: Column) -> Column:
        value_type = json_type(entry["value"])
        return build_member(
            concat_ws(".", "field_path", entry["key"]),
            value_type,
            when(value_type == "object", entry["value"]),
        )

    parent = build_member(
        col("field_path"), col("json_type"), lit(None).cast("variant")
    )
    children = transform(
        map_entries(col("value").cast("map<string,variant>")), build_child
    )
    return members.select(
        "shape", "events", inline(concat(array(parent), coalesce(children, array())))
    )
