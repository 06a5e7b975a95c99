"""UTF-8 byte access, tokenization and n-gram hashing for batches of texts, plus a size-bounded word cache."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from metricboard.llm.ragged import Ragged

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def utf8_bytes(strings: pa.Array) -> Ragged:
    """Return a zero-copy view of each string's UTF-8 bytes."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_at_offsets(texts: Ragged, offsets: np.ndarray) -> Ragged:
    """Split each row of bytes into strings, starting a new string at each given offset into ``texts.values``."""
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[offsets] = is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(texts.values)
    )
    return Ragged(parts, np.searchsorted(boundaries, texts.bounds))


def split_words(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace (space and U+0009 to U+000D), dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Ragged.of_lengths(
        word_lists.flatten(), word_lists.value_lengths().to_numpy()
    )
    is_non_empty = pc.binary_length(words.values).to_numpy() > 0
    return words if is_non_empty.all() else words.where(is_non_empty)


def as_list(strings: pa.Array) -> list:
    """Convert an Arrow string array to a Python list; much faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: Ragged) -> Ragged:
    """Replace each word with its 64-bit hash."""
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, as_list(encoded.dictionary.cast(pa.large_binary()))),
        np.uint64,
    )
    return words.holding(hashes[encoded.indices.to_numpy()])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix(first * GOLDEN_GAMMA + second)


def reduce_windows(
    rows: Ragged,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = hash_pair,
) -> Ragged:
    """Reduce each row's sliding windows of ``size`` values: to a hash by default, or a minimum with ``np.minimum``.

    The window length doubles on each pass, so this takes log2(size) passes. The last two halves may overlap.
    """
    reduced, span = rows.values, 1
    while span < size:
        step = min(span, size - span)
        reduced = combine(reduced[:-step], reduced[step:])
        span = span + step
    starts = window_starts(rows, size)
    return starts.holding(reduced[starts.values])


def window_starts(rows: Ragged, size: int) -> Ragged:
    """Return the start offsets into ``rows.values`` of each row's sliding windows of ``size`` values."""
    return Ragged.ranges(rows.bounds[:-1], np.maximum(rows.lengths() - size + 1, 0))


class WordCache:
    """A size-bounded cache of per-word ``describe`` results, which are computed only for cache misses.

    ``describe`` takes an Arrow array of distinct words and returns one numeric row per word. When the cached
    words exceed ``max_bytes``, the newer half is evicted, since frequent words tend to be cached first.
    """

    def __init__(
        self, describe: Callable[[pa.Array], Ragged], max_bytes: int = 10 << 20
    ) -> None:
        self._describe = describe
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._entries = describe(self._words)

    def expand(self, words: Ragged) -> Ragged:
        """Replace each word with its ``describe`` values, concatenated within each row."""
        encoded = words.values.cast(pa.large_string()).dictionary_encode()
        # Build the hash table on the batch's few distinct words and probe it with the much larger cache.
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        entries = self._entries.take(cache_indices).take(encoded.indices.to_numpy())
        while len(self._words) and self._words.nbytes > self._max_bytes:
            self._forget_half()
        return Ragged(entries.values, entries.bounds[words.bounds])

    def _learn(self, words: pa.Array) -> None:
        cached_entries = self._entries
        new_entries = self._describe(words)
        bounds = np.concatenate(
            [cached_entries.bounds, new_entries.bounds[1:] + cached_entries.bounds[-1]]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._entries = Ragged(
            np.concatenate([cached_entries.values, new_entries.values]), bounds
        )

    def _forget_half(self) -> None:
        num_retained = len(self._words) // 2
        bounds = self._entries.bounds[: num_retained + 1]
        self._words, self._entries = self._words[:num_retained], Ragged(
            self._entries.values[: bounds[-1]], bounds
        )
