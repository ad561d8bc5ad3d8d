"""A split-block Bloom filter stored as one row per block, built by an aggregation and probed by a join."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

# Each key sets two bits in each of the four 64-bit words of one block. With this many keys per block (about
# 21 bits per key), the false positive rate is below 0.1%.
KEYS_PER_BLOCK = 12
_WORD_COLUMNS = [f"word_{index}" for index in range(4)]


def compute_num_blocks(key_count: int) -> int:
    """Return the number of blocks needed for `key_count` keys."""
    return max(1, math.ceil(key_count / KEYS_PER_BLOCK))


def build(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    """Build a Bloom filter over the key columns. It has at most `num_blocks` rows, regardless of key count."""
    words = [
        bit_or(_bit_mask(keys, index)).alias(word_col)
        for index, word_col in enumerate(_WORD_COLUMNS)
    ]
    return df.groupBy(_block_index(keys, num_blocks)).agg(*words)


def probe(
    df: DataFrame,
    bloom_filter: DataFrame,
    keys: Sequence[str],
    num_blocks: int,
    output_col: str,
) -> DataFrame:
    """Add the boolean column `output_col`, which is false only if the row's key is not in the filter.

    Keys are hashed, so their data types must match those used to build the filter.
    """
    probed = df.select("*", _block_index(keys, num_blocks)).join(
        bloom_filter, "block", "left"
    )
    missing_bits = [
        _bit_mask(keys, index).bitwiseAND(bitwise_not(zeroifnull(word_col)))
        for index, word_col in enumerate(_WORD_COLUMNS)
    ]
    return probed.select(
        *df.columns, least(*[bits == 0 for bits in missing_bits]).alias(output_col)
    )


def _block_index(keys: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_blocks)).alias("block")


def _bit_mask(keys: Sequence[str], word_index: int) -> Column:
    second_hash = f"xxhash64(`{'`, `'.join(keys)}`, 1)"
    first_bit, second_bit = (
        f"1L << ({second_hash} >> {12 * word_index + shift} & 63)" for shift in (0, 6)
    )
    return expr(f"({first_bit}) | ({second_bit})")
