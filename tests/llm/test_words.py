"""Tests for the batch helpers shared by all Python-side operators."""

import numpy as np
import pyarrow as pa

from metricboard.llm.ragged import Ragged
from metricboard.llm.tasks import BATCH_BYTES, split_batches
from metricboard.llm.words import WordCache, as_list, reduce_windows, split_words
from tests.llm.corpus import make_text


def test_word_cache_eviction_does_not_change_results():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(as_list(words))
        return Ragged.of_lists([word.encode() for word in as_list(words)], np.uint8)

    cache = WordCache(encode_words, max_bytes=2000)
    for seed in range(5):
        texts = ["first", "", make_text(300, seed % 2)]
        encoded = cache.expand(split_words(pa.array(texts))).to_arrow().to_pylist()
        assert list(map(bytes, encoded)) == [
            text.replace(" ", "").encode() for text in texts
        ]
    assert cache_misses.count("first") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_windows_do_not_cross_row_boundaries():
    rows = Ragged.of_lists([[5, 3, 8, 9, 7, 6], [], [1, 2], [4, 4, 4]], np.uint64)
    assert reduce_windows(rows, 3, np.minimum).to_arrow().to_pylist() == [
        [3, 3, 7, 6],
        [],
        [],
        [4],
    ]
    assert reduce_windows(rows, 50).to_arrow().to_pylist() == [[]] * 4


def test_splits_batches_at_row_boundaries_without_dropping_rows():
    texts = ["x" * (BATCH_BYTES // 4)] * 9 + ["y" * 3 * BATCH_BYTES, "", "z"]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches(iter([batch, batch.slice(0, 0)]))
    ]
    assert (
        sum(chunks, []) == texts
        and 1 <= min(map(len, chunks)) <= max(map(len, chunks)) <= 5
    )
