"""Readers for the library's input tables, each stored as `NAME.parquet` in a single folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from auditweir import schemas
from auditweir.plans.spread import ensure_parallelism
from auditweir.sources.audit_log import read_audit_log
from auditweir.sources.store import read_store
from auditweir.sources.topics import read_topic


@dataclass(frozen=True)
class Tables:
    """Reads each table with its declared schema. Tables that contain JSON are partitioned to use all cores."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    @property
    def audit_log(self) -> DataFrame:
        return ensure_parallelism(
            read_audit_log(self.spark, self.path("audit_log")),
            schemas.LINE_POSITION_COLUMNS,
        )

    @property
    def raw_topic(self) -> DataFrame:
        return ensure_parallelism(
            read_topic(self.spark, self.path("raw_topic")), schemas.POSITION_COLUMNS
        )

    @property
    def ecs_topic(self) -> DataFrame:
        return ensure_parallelism(
            read_topic(self.spark, self.path("ecs_topic")), schemas.POSITION_COLUMNS
        )

    @property
    def event_store(self) -> DataFrame:
        return read_store(self.spark, self.path("event_store"))

    @property
    def allowlist_topic(self) -> DataFrame:
        return read_topic(self.spark, self.path("allowlist_topic"), schemas.CHANGELOG)

    @property
    def user_allowlist_topic(self) -> DataFrame:
        return read_topic(
            self.spark, self.path("user_allowlist_topic"), schemas.CHANGELOG
        )

    @property
    def hop_samples(self) -> DataFrame:
        return self._read("hop_samples", schemas.HOP_SAMPLES)

    @property
    def exec_reviews(self) -> DataFrame:
        return self._read("exec_reviews", schemas.EXEC_REVIEWS)

    @property
    def field_map(self) -> DataFrame:
        return self._read("field_map", schemas.FIELD_MAP)

    @property
    def detection_rules(self) -> DataFrame:
        return self._read("detection_rules", schemas.DETECTION_RULES)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
