"""Mapping of raw records to documents, and the lookup state that the hops cache for it while they run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, max_by

from auditweir import schemas
from auditweir.files import resolve_path
from auditweir.operators.allowlist import changes
from auditweir.operators.approval import Policy, stamp, stamp_on_arrival
from auditweir.operators.documents import to_json_line
from auditweir.operators.field_map import load_mapping, with_mapped_fields
from auditweir.operators.normalize import exec_events, map_records, with_default_cluster
from auditweir.plans.joins import Lookup
from auditweir.plans.scratch import new_scratch_path
from auditweir.sources.topics import read_topic


@dataclass(frozen=True)
class Mapping:
    """Options for mapping raw records to documents.

    If `allowlist` is set to a changelog location, exec events get an approval flag. It reflects the allowlist at batch
    processing time or, with `as_arrived`, as of the record timestamp. `field_map` is the location of a table of
    additional field mappings.
    """

    allowlist: str | None = None
    policy: Policy = Policy.GROUP
    default_cluster: str | None = None
    ingested: bool = False
    field_map: str | None = None
    as_arrived: bool = False


class LiveAllowlist:
    """A snapshot of a changelog's active keys, built in full on first use and then updated incrementally.

    A stream-static join would keep its initial file listing, so a revoked grant would continue to approve execs.
    Each snapshot is written to a new directory that outlives its batch, and is deleted once the next one replaces it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._folder: str | None = None
        self._records, self._last_offset = 0, None
        self._keys: Lookup | None = None

    def keys(self) -> Lookup:
        changelog = read_topic(self._spark, self._location, schemas.CHANGELOG)
        offset = col("msg_offset")
        is_applied = offset <= lit(self._last_offset)
        record_count, applied_count, last_offset = changelog.agg(
            count("*"), count_if(is_applied), F.max(offset)
        ).first()
        if self._keys is not None and record_count == applied_count == self._records:
            return self._keys
        changelog = changelog.filter(offset <= lit(last_offset))
        # Rebuild the snapshot from scratch if records were added or removed in the offset range already applied.
        if applied_count and applied_count == self._records:
            self._fold(
                self._written().unionByName(
                    _select_allowlist_changes(changelog.filter(~is_applied))
                )
            )
        else:
            self._fold(_select_allowlist_changes(changelog))
        active_keys = Lookup.of_written(self._written().select("msg_key"))
        self._records, self._last_offset, self._keys = (
            record_count,
            last_offset,
            active_keys,
        )
        return active_keys

    def _fold(self, changes_df: DataFrame) -> None:
        latest_change_aggs = max_by("is_grant", "msg_offset").alias("is_grant"), F.max(
            "msg_offset"
        ).alias("msg_offset")
        snapshot_dir = new_scratch_path(self._spark, "allowlist")
        changes_df.groupBy("msg_key").agg(*latest_change_aggs).filter(
            "is_grant"
        ).write.parquet(snapshot_dir)
        previous_dir, self._folder = self._folder, snapshot_dir
        if previous_dir:
            file_system, path = resolve_path(self._spark, previous_dir)
            file_system.delete(path, True)

    def _written(self) -> DataFrame:
        return self._spark.read.parquet(self._folder)


class Mapper:
    """Applies a `Mapping` during one run of a hop. The field map is read once, when the run starts."""

    def __init__(self, spark: SparkSession, mapping: Mapping):
        self._mapping = mapping
        self._allowlist = mapping.allowlist and LiveAllowlist(spark, mapping.allowlist)
        reader = spark.read.schema(schemas.FIELD_MAP)
        self._fields = mapping.field_map and load_mapping(
            reader.parquet(mapping.field_map)
        )

    def leaves(self, records: DataFrame) -> DataFrame:
        """Return every record with `json_form`, `is_event` and its flattened document, using a single full parse."""
        mapping = self._mapping
        documents = map_records(records, mapping.default_cluster, mapping.ingested)
        documents = documents if mapping.field_map else documents.drop("msg_value")
        if mapping.allowlist is None:
            return documents
        exec_events_df = with_default_cluster(
            exec_events(records, *mapping.policy.columns), mapping.default_cluster
        )
        if mapping.as_arrived:
            allowlist_history = changes(
                read_topic(records.sparkSession, mapping.allowlist, schemas.CHANGELOG)
            )
            return stamp_on_arrival(
                documents, allowlist_history, mapping.policy, exec_events_df
            )
        return stamp(documents, self._allowlist.keys(), mapping.policy, exec_events_df)

    def texts(self, records: DataFrame) -> DataFrame:
        """Like `leaves`, but serialize the document as JSON in `msg_value`. A field map adds `document_id` and `mapped_paths`."""
        flattened_df = self.leaves(records)
        passthrough_columns = [
            *[name for name in records.columns if name != "msg_value"],
            "json_form",
            "is_event",
        ]
        if self._mapping.field_map is None:
            return flattened_df.select(
                *passthrough_columns, to_json_line(flattened_df).alias("msg_value")
            )
        serialized_df = flattened_df.select(
            *passthrough_columns,
            "msg_value",
            expr("row_id AS document_id"),
            to_json_line(flattened_df).alias("document"),
        )
        return (
            with_mapped_fields(serialized_df, self._fields)
            .drop("msg_value")
            .withColumnRenamed("document", "msg_value")
        )


def _select_allowlist_changes(changelog: DataFrame) -> DataFrame:
    return changes(changelog).select("msg_key", "is_grant", "msg_offset")
