"""Compute exact token counts for a byte-level BPE tokenizer without generating token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from metricboard.llm.byte_bpe import read_tokenizer_json, split_chunks
from metricboard.llm.corpus import select_texts
from metricboard.llm.ragged import Ragged
from metricboard.llm.tasks import Columns, map_texts
from metricboard.llm.words import WordCache, as_list

MergeRanks = Mapping[tuple[str, str], int]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without a shuffle.

    Counts match the ``tokenizers`` library for the file at ``tokenizer_path``, with no special tokens added.
    A special token that appears in the text counts as one. Null and empty texts have 0 bytes and 0 tokens. A word
    of n bytes takes O(n log n) time. Duplicate rows and null ids are kept, and other columns are ignored.
    """
    texts = select_texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    counter_factory = partial(_TokenCounter, read_tokenizer_json(tokenizer_path))
    return map_texts(
        texts, counter_factory, "n_tokens long", keep=["doc_id", "n_bytes"]
    )


def count_after_merges(word: str, ranks: MergeRanks) -> int:
    """Return the number of symbols left after applying the BPE merges in ``ranks`` to the characters of ``word``.

    Symbols form a doubly linked list, and a heap orders adjacent pairs by rank, then position. The heap uses lazy
    deletion: a pair invalidated by an earlier merge is skipped when popped.
    """
    # The trailing empty symbol is a sentinel that follows the last symbol and, at index -1, precedes the first.
    symbols, count = [*word, ""], len(word)
    prev_index = list(range(-1, count))
    next_index = list(range(1, count + 2))
    heap = [
        (ranks[pair], index)
        for index, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = ""
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        count -= 1
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return count


class _TokenCounter:
    """Per-task token counter that caches the count for each distinct chunk."""

    def __init__(self, definition: str) -> None:
        self._ranks, self._specials = _parse_merge_rules(definition)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._lexicon = WordCache(self._count_chunks)

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        return [self._lexicon.expand(split_chunks(batch["text"])).reduce(np.add)]

    def _count_chunks(self, chunks: pa.Array) -> Ragged:
        return Ragged.singles(
            np.fromiter(map(self._count_chunk, as_list(chunks)), np.int64)
        )

    def _count_chunk(self, chunk: str) -> int:
        parts = self._specials.split(chunk)
        count = len(parts) - 1
        for part in parts:
            for word, _ in self._split(part):
                count += count_after_merges(word, self._ranks)
        return count


@lru_cache(maxsize=2)
def _parse_merge_rules(definition: str) -> tuple[MergeRanks, re.Pattern]:
    """Return the BPE merge ranks and a regex that matches the special tokens, longest first."""
    tokenizer = json.loads(definition)
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in tokenizer["model"]["merges"]
    )
    special_tokens = sorted(
        (token["content"] for token in tokenizer["added_tokens"]), key=len, reverse=True
    )
    pattern = "|".join(map(re.escape, special_tokens)) or "(?!)"
    return {tuple(pair): rank for rank, pair in enumerate(pairs)}, re.compile(pattern)
