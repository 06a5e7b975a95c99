"""Length-limited canonical Huffman coding for independently decodable blocks of ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from metricboard.errors import DataError, SettingError

IDS_PER_BLOCK = 512

# A code, plus up to seven preceding bits in its first byte, must fit in the decoder's 32-bit window.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length from ``counts``, limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise SettingError(
            f"max_bits must be 1 to {MAX_CODE_BITS} and enough for {len(used_ids)} ids, not {max_bits}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[used_ids]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(used_ids))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code defined by ``lengths`` alone, with codes assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._lengths = lengths.astype(np.uint8)
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_rows = 1 << (self._bits - lengths[self._ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        table_offsets = np.cumsum(self._table_rows) - self._table_rows
        self._left_aligned[self._ids] = table_offsets.astype(np.uint64) << (
            64 - self._bits
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode ``ids`` MSB-first, returning the bytes and the bit offset of each block of ``IDS_PER_BLOCK`` ids."""
        lengths = self._lengths[ids]
        if not lengths.all():
            raise DataError("an id has no code")
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        offsets = np.cumsum(lengths, dtype=np.uint64)
        num_bytes = (int(offsets[-1]) + 7) // 8
        offsets -= lengths
        # A code starts in every 32-bit word except possibly the last. Pack each word's codes and carry the overflow.
        word_indices = offsets >> 5
        word_starts = np.flatnonzero(
            np.concatenate([[True], word_indices[1:] != word_indices[:-1]])
        )
        packed = np.bitwise_or.reduceat(
            self._left_aligned[ids] >> (offsets & 31), word_starts
        )
        words = np.append(packed >> 32, np.uint64(0))
        words[1:] |= packed & 0xFFFFFFFF
        return words.astype(">u4").tobytes()[:num_bytes], offsets[
            ::IDS_PER_BLOCK
        ].astype(np.int64)

    def decode(
        self, data: bytes, block_offsets: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        """Decode the ids in ``[start, end)``, vectorised over only the blocks needed, with one lookup per id."""
        first_block = start // IDS_PER_BLOCK
        offsets = block_offsets[first_block : -(-end // IDS_PER_BLOCK)].astype(np.int64)
        padded = data + bytes(IDS_PER_BLOCK * MAX_CODE_BITS // 8 + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((IDS_PER_BLOCK, len(offsets)), np.uint32)
        for step in range(IDS_PER_BLOCK):
            lookahead = (windows[offsets >> 3] << (offsets & 7).astype(np.uint32)) >> (
                32 - self._bits
            )
            self._table.take(lookahead, out=entries[step], mode="clip")
            offsets += entries[step] & 31
        num_skipped = first_block * IDS_PER_BLOCK
        return (entries.T.ravel() >> 5)[start - num_skipped : end - num_skipped]

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table indexed by lookahead bits. Each entry is packed as ``id << 5 | code_length``."""
        return np.repeat(
            (self._ids << 5 | self._lengths[self._ids]).astype(np.uint32),
            self._table_rows,
        )
