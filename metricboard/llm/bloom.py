"""Size-bounded Bloom filters for pruning non-matching rows before a join."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, shiftright, xxhash64

# 32 MB cap. Too many keys raise the false positive rate, but the subsequent join keeps the result exact.
MOST_WORDS = 1 << 22

# The upper 32 bits of a hash select a 64-bit word; the 6-bit fields at these offsets select bits within it.
_PROBES = (0, 6, 12, 18)


class BloomFilter:
    """Bloom filter built from a single-column DataFrame of 64-bit hashes, with about ``bits_each`` bits per hash."""

    def __init__(self, hashes_df: DataFrame, bits_each: int) -> None:
        num_words = min(
            1 << (hashes_df.count() * bits_each // 64).bit_length(), MOST_WORDS
        )
        self._words = np.zeros(num_words, np.int64)
        word_index, bitmask = self._probe(hashes_df[0])
        word_indices, words = (
            hashes_df.groupBy(word_index).agg(bit_or(bitmask)).toArrow().columns
        )
        self._words[word_indices.to_numpy()] = words.to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        words = self._words[hashes >> 32 & len(self._words) - 1]
        indices = np.flatnonzero(words)
        for shift in _PROBES:
            indices = indices[words[indices] >> (hashes[indices] >> shift & 63) & 1 > 0]
        return indices

    def filter(self, rows: DataFrame, hash_col: Column) -> DataFrame:
        """Keep rows whose hash the filter might contain. The bit array is sent to tasks via a scalar subquery."""
        words = pa.ListArray.from_arrays([0, len(self._words)], self._words)
        word_index, bitmask = self._probe(hash_col)
        word = rows.sparkSession.createDataFrame(pa.table({"words": words})).scalar()[
            word_index
        ]
        return rows.where(word.bitwiseAND(bitmask).eqNullSafe(bitmask))

    def _probe(self, hash_col: Column) -> tuple[Column, Column]:
        bits = (
            shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in _PROBES
        )
        bitmask = reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits),
        )
        return (
            shiftright(hash_col, 32).bitwiseAND(len(self._words) - 1).cast("int"),
            bitmask,
        )


def bloom_filter_join(
    rows: DataFrame, build_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a selective inner or semi join with a materialized table, pruning most unmatched rows before the shuffle."""
    return (
        BloomFilter(build_df.select(xxhash64(key)), bits_each=16)
        .filter(rows, xxhash64(key))
        .join(build_df, key, how)
    )
