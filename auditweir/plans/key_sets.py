"""Look up a batch's keys in a much larger table without shuffling that table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, struct

from auditweir.plans import bloom
from auditweir.plans.joins import get_broadcast_limit, json_bytes

# Size of one Bloom filter block in a broadcast hash table.
_BLOCK_BYTES = 64

# At this load the filter still rejects two thirds of non-matching keys. Beyond it, probing is not worthwhile.
_MAX_KEYS_PER_BLOCK = 64


@dataclass(frozen=True)
class KeySet:
    """Exact, null-safe semi and anti joins for tables that are unique on `keys`.

    The keys are broadcast if their measured size is within `spark.auditweir.broadcastBytes`. Otherwise a Bloom
    filter of at most that size is broadcast, and only rows that pass it are shuffled for the exact join. If the
    keys would saturate that filter, `blocks` is zero and both sides are shuffled.
    """

    written: DataFrame
    members: DataFrame
    keys: Sequence[str]
    small: bool
    blocks: int
    stats: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls, materialized: DataFrame, keys: Sequence[str], **aggregates: Column
    ) -> KeySet:
        """Build a key set by measuring a materialized DataFrame, which is cheap and safe to re-read.

        `stats` holds any extra aggregates, computed in the same pass.
        """
        row_count, key_bytes, *values = materialized.agg(
            count("*"), json_bytes(*keys), *aggregates.values()
        ).first()
        return replace(
            cls.sized(materialized, keys, row_count, key_bytes),
            stats=dict(zip(aggregates, values, strict=True)),
        )

    @classmethod
    def sized(
        cls,
        materialized: DataFrame,
        keys: Sequence[str],
        row_count: int,
        key_bytes: int,
    ) -> KeySet:
        """Build a key set from a materialized DataFrame with a known row count and key size (`json_bytes`)."""
        broadcast_limit = get_broadcast_limit(materialized.sparkSession)
        num_blocks = min(
            bloom.compute_num_blocks(row_count), broadcast_limit // _BLOCK_BYTES
        )
        return cls(
            materialized,
            materialized,
            keys,
            key_bytes <= broadcast_limit,
            num_blocks if row_count <= num_blocks * _MAX_KEYS_PER_BLOCK else 0,
        )

    def subset(self, members: DataFrame) -> KeySet:
        """Restrict the key set to `members`, reusing the full set's size and Bloom filter."""
        return replace(self, members=members)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        if self.small or not self.blocks:
            return self._compare(df, "left_semi")
        return self._compare(self._sift(df)[0], "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        if self.small or not self.blocks:
            return self._compare(df, "left_anti")
        candidates, unmatched = self._sift(df)
        return unmatched.unionByName(self._compare(candidates, "left_anti"))

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches using the Bloom filter."""
        bloom_filter = broadcast(bloom.build(self.written, self.keys, self.blocks))
        probed = bloom.probe(df, bloom_filter, self.keys, self.blocks, "_candidate")
        return probed.filter("_candidate").drop("_candidate"), probed.filter(
            "NOT _candidate"
        ).drop("_candidate")

    def _compare(self, df: DataFrame, how: str) -> DataFrame:
        join_key = struct(*self.keys)
        members = self.members.select(join_key.alias("_member"))
        return df.join(
            broadcast(members) if self.small else members,
            join_key == col("_member"),
            how,
        )
