"""Upsert sink: a Parquet table with one row per key, for clusters without a table format that supports MERGE.

The table is merge-on-read. An upsert writes only its own rows, so the cost of a micro-batch depends on the batch
size, not the table size. Reads merge these pending rows with the base rows (stored under `settled`). Once pending
data reaches a fixed fraction of the table size, `settle` compacts it, rewriting only the files that contain an
overwritten row. Both find overwritten rows with a `KeySet`, so the base rows are scanned but not shuffled.

Each write goes to a new folder and is committed through one small manifest file, so a job can stop at any point
and readers always see a consistent snapshot. Only one job may write to a table at a time. Files are never deleted:
`unused_folders` lists the paths that an operator may remove.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from auditweir.files import AppendOnlyDirectory
from auditweir.plans.joins import json_bytes
from auditweir.plans.key_sets import KeySet
from auditweir.plans.ordered import get_latest_per_key
from auditweir.plans.scratch import materialize_with_stats

# Optional tombstone column on upserted rows: if true, the row's key is deleted.
DELETED_COLUMN = "_deleted"

# Number of pending folders, or of folders for one day partition, at which they become eligible for compaction.
COMPACT_AFTER_CONF = "spark.auditweir.settleAfter"
DEFAULT_COMPACT_AFTER = 16

# Minimum ratio of pending bytes to base bytes for an upsert to trigger compaction, which scans the table.
COMPACTION_RATIO_CONF = "spark.auditweir.settleShare"
DEFAULT_COMPACTION_RATIO = 0.05

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class BatchId:
    """Identifies a micro-batch by its stream ID, which is stable across restarts, and its batch number."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number:08d}"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. Each `settled` path is a folder, or a file in a partially rewritten folder."""

    version: int = 0
    schema: dict | None = None
    settled: list[str] = field(default_factory=list)
    pending: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    settled_bytes: int = 0


class KeyedTable:
    """A table deduplicated on `keys`. The row with the highest `order` is kept, and ties go to the latest upsert.

    Key comparison is null-safe. `day` is a date column to partition by; a key may move between partitions.
    `tier` is an integer column that takes precedence over `order` and is mostly constant within a write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        day: str | None = None,
        tier: str | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.day = day
        self.tier = tier
        self.order = [tier, *order] if tier else list(order)
        self._folder = AppendOnlyDirectory(spark, path)
        self._settle_after = int(
            spark.conf.get(COMPACT_AFTER_CONF, str(DEFAULT_COMPACT_AFTER))
        )
        self._settle_share = float(
            spark.conf.get(COMPACTION_RATIO_CONF, str(DEFAULT_COMPACTION_RATIO))
        )
        self._known = _Manifest()

    def exists(self) -> bool:
        """Return whether any write, even an empty batch, has been committed."""
        return self._manifest().version > 0

    def is_settled(self) -> bool:
        """Return whether the table has no pending rows, so that reads are plain scans."""
        return not self._manifest().pending

    def streams(self) -> list[str]:
        """Return the IDs of the streams that have written to the table, in order of first commit."""
        return list(self._manifest().last_batches)

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether the batch is already committed. Sinks that increment stored values check this first."""
        return batch.number <= self._manifest().last_batches.get(batch.stream, -1)

    def read(
        self, only: DataFrame | None = None, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in `only`, which must be materialized.

        If `columns` is given, read only those columns plus the key, ordering and partition columns.
        """
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        if columns:
            required_columns = {*columns, *self.keys, *self.order, self.day}
            schema = StructType(
                [
                    column
                    for column in StructType.fromJson(manifest.schema)
                    if column.name in required_columns
                ]
            )
            manifest = replace(manifest, schema=schema.jsonValue())
        filter_keys = (
            (lambda df: df) if only is None else KeySet.of(only, self.keys).among
        )
        base_df = filter_keys(self._settled(manifest, manifest.settled))
        if not manifest.pending:
            return base_df.drop("_key", "_file")
        changes_df, changed_keys = self._pending(manifest)
        changes_df = filter_keys(changes_df)
        candidates_df = self._rivals(base_df, changed_keys.stats.get("lowest_tier"))
        if candidates_df is not None and (
            changed_keys.small or self._may_outrank(candidates_df, changed_keys.written)
        ):
            superseded_df = self._clashes(
                changed_keys.among(candidates_df), changes_df
            ).filter("NOT overwrites")
            if changed_keys.small:
                changes_df = changes_df.join(
                    broadcast(superseded_df), "_key", "left_anti"
                )
            else:
                changes_df = _drop_superseded_changes(changes_df, superseded_df)
        return _union_upserts(
            changed_keys.subset(changes_df).outside(base_df), changes_df
        )

    def upsert(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert rows, which must be unique by key, and mark `batch` as applied in the same commit.

        New columns are added to the table schema and are null for existing rows.
        """
        manifest = self._manifest()
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, lit(False))
        if not manifest.version:
            self.overwrite(
                rows.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN), batch
            )
            return
        folder = self._write_pending(rows.withColumn("_version", lit(manifest.version)))
        current_schema = StructType.fromJson(manifest.schema)
        schema = StructType(
            [
                *current_schema,
                *rows.drop(DELETED_COLUMN, *current_schema.names).schema.toNullable(),
            ]
        )
        self._commit(
            replace(
                manifest, schema=schema.jsonValue(), pending=[*manifest.pending, folder]
            ),
            batch,
        )
        if len(self._known.pending) >= self._settle_after:
            self._tidy(self._known)

    def overwrite(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        manifest = replace(
            self._manifest(), schema=rows.schema.toNullable().jsonValue(), pending=[]
        )
        written_paths = self._write(rows)
        self._commit(
            replace(
                manifest,
                settled=written_paths,
                settled_bytes=self._bytes(written_paths),
            ),
            batch,
        )

    def settle(self) -> None:
        """Compact the pending rows into the base files, so that subsequent reads are plain scans."""
        manifest = self._manifest()
        if not manifest.pending:
            return
        changes_df, changed_keys = self._pending(manifest)
        conflicts_df, stats = materialize_with_stats(
            self._clashes(
                changed_keys.among(self._settled(manifest, manifest.settled)),
                changes_df,
            ),
            files=collect_set(when(col("overwrites"), col("file"))),
            bytes=json_bytes("_key"),
        )
        conflict_keys = KeySet.sized(
            conflicts_df, ["_key"], stats["rows"], stats["bytes"]
        )
        stale_paths, retained_paths = self._divide(
            manifest.settled, set(stats["files"])
        )

        def drop_conflicts(df: DataFrame, condition: str) -> DataFrame:
            return conflict_keys.subset(conflicts_df.filter(condition)).outside(df)

        upserts_df = drop_conflicts(changes_df, "NOT overwrites").hint(
            "rebalance", *filter(None, [self.day])
        )
        new_paths = self._write(
            _union_upserts(
                drop_conflicts(self._settled(manifest, stale_paths), "overwrites"),
                upserts_df,
            )
        )
        base_bytes = (
            manifest.settled_bytes - self._bytes(stale_paths) + self._bytes(new_paths)
        )
        self._commit(
            replace(
                manifest,
                settled=retained_paths + new_paths,
                settled_bytes=base_bytes,
                pending=[],
            )
        )

    def unused_folders(self) -> list[str]:
        """List folders and files not referenced by the current version. Safe to delete once no job reads or writes."""
        manifest = self._manifest()
        referenced = {*manifest.settled, *manifest.pending}
        partly_referenced = set(map(_get_part_folder, manifest.settled)) - referenced
        folders = [
            part
            for name in self._folder.names("settled")
            for part in self._parts(f"settled/{name}")
        ]
        paths = [
            part
            for folder in folders
            for part in (
                self._files(folder) if folder in partly_referenced else [folder]
            )
        ]
        paths += [f"pending/{name}" for name in self._folder.names("pending")]
        return [self._folder / part for part in paths if part not in referenced]

    def _tidy(self, manifest: _Manifest) -> None:
        """Compact if the compaction ratio is reached. Otherwise merge pending folders without reading base rows."""
        older_folders = manifest.pending[: -self._settle_after]
        recent_folders = manifest.pending[-self._settle_after :]
        if self._bytes(manifest.pending) >= self._settle_share * manifest.settled_bytes:
            self.settle()
        elif self._bytes(recent_folders[:1]) <= self._bytes(recent_folders[1:]):
            # To limit write amplification, re-merge a folder only if the combined input is at least twice its size.
            merged_folder = self._write_pending(
                get_latest_per_key(
                    self._changes(manifest, recent_folders),
                    self.keys,
                    [*self.order, "_version"],
                )
            )
            self._commit(replace(manifest, pending=[*older_folders, merged_folder]))

    def _divide(
        self, base_paths: list[str], affected_files: set[str]
    ) -> tuple[list[str], list[str]]:
        """Return the paths to rewrite and to retain, given the `day/name` of each file with an overwritten row."""
        folders_per_day = Counter(
            map(self._day_of, set(map(_get_part_folder, base_paths)))
        )
        affected_days = {file.partition("/")[0] for file in affected_files}
        stale_paths, retained_paths = [], []
        for part in base_paths:
            day = self._day_of(part)
            if folders_per_day[day] >= self._settle_after:
                stale_paths.append(part)
                continue
            files = self._files(part) if day in affected_days else []
            stale_files = {
                file
                for file in files
                if f"{day}/{file.rpartition('/')[2]}" in affected_files
            }
            stale_paths += sorted(stale_files)
            retained_paths += (
                [file for file in files if file not in stale_files]
                if stale_files
                else [part]
            )
        return stale_paths, retained_paths

    def _rivals(self, base_df: DataFrame, min_tier: int | None) -> DataFrame | None:
        """Return the base rows that could supersede a pending row, or None if there are none.

        Rows below the minimum pending tier cannot, and their files are skipped using Parquet statistics.
        """
        if min_tier is None:
            return base_df if self.order else None
        candidates_df = base_df.filter(col(self.tier) >= min_tier)
        return candidates_df if candidates_df.limit(1).count() else None

    def _may_outrank(self, base_df: DataFrame, pending_df: DataFrame) -> bool:
        """Return whether any base row ranks above the lowest pending row. Unlike `_clashes`, this shuffles no keys."""
        sort_key = struct(*self.order)
        return (
            base_df.filter(sort_key > pending_df.agg(F.min(sort_key)).scalar()).count()
            > 0
        )

    def _clashes(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return each key present in both inputs, whether the change `overwrites` the base row, and that row's `file`."""
        day = (
            coalesce(col(self.day).cast("string"), lit(_NULL_PARTITION))
            if self.day
            else lit(_NULL_PARTITION)
        )
        old_df = base_df.select(
            "_key",
            struct(*self.order).alias("old"),
            concat_ws("/", day, "_file").alias("file"),
        )
        new_df = changes_df.select("_key", struct(*self.order).alias("new"))
        return old_df.join(new_df, "_key").selectExpr(
            "_key", "new >= old AS overwrites", "file"
        )

    def _settled(self, manifest: _Manifest, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._folder / "settled"
        )
        df = reader.parquet(*[self._folder / path for path in paths])
        return df.select(
            struct(*self.keys).alias("_key"),
            expr("_metadata.file_name AS _file"),
            *schema.names,
        )

    def _pending(self, manifest: _Manifest) -> tuple[DataFrame, KeySet]:
        """Return the highest-ranked change per key since the last compaction, and the set of changed keys."""
        changes_df = self._changes(manifest, manifest.pending)
        tier_aggs = {"lowest_tier": _min_nulls_first(self.tier)} if self.tier else {}
        changed_keys = KeySet.of(changes_df, self.keys, **tier_aggs)
        if len(manifest.pending) > 1:
            changes_df = get_latest_per_key(
                changes_df, self.keys, [*self.order, "_version"]
            )
        return changes_df.withColumn("_key", struct(*self.keys)), changed_keys

    def _changes(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        schema = (
            StructType.fromJson(manifest.schema)
            .add(DELETED_COLUMN, "boolean")
            .add("_version", "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *[self._folder / folder for folder in folders]
        )

    def _write_pending(self, changes_df: DataFrame) -> str:
        folder = f"pending/{uuid.uuid4().hex}"
        changes_df.write.parquet(self._folder / folder)
        return folder

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"settled/write=w{uuid.uuid4().hex}"
        rows.write.parquet(self._folder / folder, partitionBy=self.day)
        return self._parts(folder)

    def _parts(self, write_folder: str) -> list[str]:
        """List the day partition folders of one write, or the write folder itself if the table is unpartitioned."""
        if not self.day:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in self._folder.names(write_folder)
            if name.startswith(f"{self.day}=")
        ]

    def _files(self, part: str) -> list[str]:
        if part != _get_part_folder(part):
            return [part]
        return [
            f"{part}/{name}"
            for name in self._folder.names(part)
            if name.startswith("part-")
        ]

    def _bytes(self, paths: list[str]) -> int:
        return sum(map(self._folder.size, paths))

    def _day_of(self, part: str) -> str:
        return (
            _get_part_folder(part).rpartition("=")[2] if self.day else _NULL_PARTITION
        )

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._known.version, 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._known.version:
            self._known = _Manifest(
                **json.loads(self._folder.read_text(_manifest_name(version)))
            )
        return self._known

    def _commit(self, manifest: _Manifest, batch: BatchId | None = None) -> None:
        applied_batches = {batch.stream: batch.number} if batch else {}
        new_manifest = replace(
            manifest,
            version=manifest.version + 1,
            last_batches=manifest.last_batches | applied_batches,
        )
        self._folder.create_text(
            _manifest_name(new_manifest.version), json.dumps(asdict(new_manifest))
        )
        self._known = new_manifest


def _min_nulls_first(column: str) -> Column:
    """Return an aggregate expression for the column's minimum, treating null as the lowest value."""
    return when(bool_and(isnotnull(column)), F.min(column))


def _drop_superseded_changes(
    changes_df: DataFrame, superseded_df: DataFrame
) -> DataFrame:
    """Drop superseded changes. Sizing their keys first costs a job, but avoids shuffling many full rows to drop a few."""
    key_count, key_bytes = superseded_df.agg(count("*"), json_bytes("_key")).first()
    return (
        KeySet.sized(superseded_df, ["_key"], key_count, key_bytes).outside(changes_df)
        if key_count
        else changes_df
    )


def _union_upserts(unchanged_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
    unchanged_df = unchanged_df.drop("_key", "_file")
    return unchanged_df.unionByName(
        upserts_df.filter(~col(DELETED_COLUMN)).select(*unchanged_df.columns)
    )


def _get_part_folder(part: str) -> str:
    return part.partition("/part-")[0]


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:010d}.json"
