"""Reconstruct the merge rules of a BPE vocabulary from its token ranks."""

from __future__ import annotations

import heapq
import os
from collections.abc import Mapping
from dataclasses import dataclass
from typing import AnyStr

import numpy as np
import pandas as pd


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules sorted by `rank`. Merge `i` combines token ids `left[i]` and `right[i]` into `product[i]`."""

    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    product: np.ndarray
    pairs: pd.Index

    @classmethod
    def of(cls, ranks: Mapping[AnyStr, int], ids: Mapping[AnyStr, int]) -> MergeTable:
        """Build the table by finding the unique pair that merges into each token.

        A token only forms where no merge has crossed its boundaries, so running BPE on it alone gives the same pair.
        """
        splits = ((token, merge_sequence(token, ranks, fewest=2)) for token in ranks)
        merges = sorted(
            (ranks[token], *map(ids.get, parts), ids[token])
            for token, parts in splits
            if len(parts) == 2
        )
        rank, left, right, product = np.array(merges, np.int32).reshape(-1, 4).T.copy()
        return cls(rank, left, right, product, pd.Index(pair_keys(left, right)))

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge index for each pair of token ids, or -1 if there is none."""
        return self.pairs.get_indexer(pair_keys(left, right))


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def merge_sequence(
    sequence: AnyStr, ranks: Mapping[AnyStr, int], fewest: int = 1
) -> list[AnyStr]:
    """Merge adjacent pairs, lowest rank first and leftmost on ties, until none can merge or `fewest` parts remain."""
    length = len(sequence)
    end_by_start = {start: start + 1 for start in range(length)}
    start_by_end = {start + 1: start for start in range(length)}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int, end: int) -> None:
        if (rank := ranks.get(sequence[start:end])) is not None:
            heapq.heappush(heap, (rank, start, middle, end))

    for start in range(length - 1):
        push_candidate(start, start + 1, start + 2)
    while heap and len(end_by_start) > fewest:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle]
            end_by_start[start], start_by_end[end] = end, start
            if start > 0:
                push_candidate(start_by_end[start], start, end)
            if end < length:
                push_candidate(start, end, end_by_start[end])
    return [sequence[start:end] for start, end in end_by_start.items()]
