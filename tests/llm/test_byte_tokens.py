"""Tests for token counts and token files, using the ``tokenizers`` library as the reference."""

import heapq
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from metricboard import SettingError
from metricboard.llm.byte_bpe import ChunkEncoder, read_tokenizer_json
from metricboard.llm.huffman import IDS_PER_BLOCK, CanonicalCode, compute_code_lengths
from metricboard.llm.queries import BYTE_TOKENIZER, tokenizer_path
from metricboard.llm.token_counts import count_after_merges, count_tokens
from metricboard.llm.token_files import read_token_files, write_token_files
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_ROWS, documents

ROWS = [*EDGE_CASE_ROWS, *enumerate([*EDGE_CASE_TEXTS, "ab" * 30_000], 100)]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return ChunkEncoder(read_tokenizer_json(path))


@pytest.fixture(scope="module")
def stream(spark, path, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    write_token_files(
        documents(spark, ROWS), output_dir, path, end_id=50256, max_bits=13
    )
    return output_dir


def test_token_counts_match_reference_tokenizer(spark, path, library_ids):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in ROWS
    ]
    assert_same_rows(count_tokens(documents(spark, ROWS), path).collect(), expected)


@pytest.mark.parametrize(
    ("word", "count"),
    [("", 0), ("a", 1), ("aaa", 2), ("aaaa", 1), ("abc", 2), ("aaab", 2)],
)
def test_merges_lowest_rank_first_then_leftmost(word, count):
    ranks = {
        ("b", "c"): 0,
        ("a", "a"): 1,
        ("a", "b"): 2,
        ("ab", "c"): 3,
        ("aa", "aa"): 4,
    }
    assert count_after_merges(word, ranks) == count


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\t,.'sa1é  €", "<|endoftext|>"]) | st.text(max_size=2)
        ),
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, library_ids, parts):
    texts = list(map("".join, parts))
    assert encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(SettingError):
        read_tokenizer_json(tokenizer_path("word_bpe_49k.json"))


def test_token_files_round_trip_in_doc_id_order(spark, stream, library_ids):
    rows = read_token_files(spark, stream).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert_same_rows(
        actual, [(doc_id, [*library_ids(text), 50256]) for doc_id, text in ROWS]
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    files = sorted(
        Path(stream).glob("segments/*/*.parquet"),
        key=lambda file: int(file.parent.name.partition("=")[2]),
    )
    stored_doc_ids = [
        doc_id
        for file in files
        for segment in pq.ParquetFile(file).read()["doc_ids"].to_pylist()
        for doc_id in segment
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in rows]
        == [*sorted(doc_id for doc_id, _ in ROWS if doc_id is not None), None, None]
    )


def test_reads_only_requested_offset_range(spark, stream):
    rows = read_token_files(spark, stream).orderBy("start").collect()
    subset = read_token_files(spark, stream, start=rows[5].start, end=rows[7].start + 1)
    assert subset.orderBy("start").collect() == rows[5:8]
    assert read_token_files(
        spark, stream, start=rows[4].start + 1, end=rows[5].start
    ).isEmpty()


def test_write_fails_if_token_files_exist(spark, stream, path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, ROWS[:1]), stream, path)


def test_handles_empty_input(spark, path, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), path)
    assert (
        read_token_files(spark, str(tmp_path)).isEmpty()
        and count_tokens(documents(spark, []), path).isEmpty()
    )


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 1, 2, 5, 13, 40])
    candidates = (
        lengths
        for lengths in product(range(1, max_bits + 1), repeat=6)
        if sum(0.5**n for n in lengths) <= 1
    )
    lengths = compute_code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and counts @ lengths == min(
        counts @ candidate for candidate in candidates
    )


def test_large_max_bits_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(1).integers(1, 500, 300)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert counts @ compute_code_lengths(counts, 24) == cost
    with pytest.raises(SettingError):
        compute_code_lengths(counts, 8)


def test_codes_are_canonical():
    data, _ = CanonicalCode(np.array([2, 1, 3, 0, 3])).encode(np.array([0, 1, 2, 4]))
    assert data == bytes([0b10_0_110_11, 0b1_0000000])


@pytest.mark.parametrize(
    ("size", "distinct", "max_bits"),
    [(1, 1, 1), (IDS_PER_BLOCK, 2, 1), (5000, 1, 8), (90_000, 40_000, 14)],
)
def test_blocks_decode_independently(size, distinct, max_bits):
    ids = np.random.default_rng(size).zipf(1.2, size) % distinct
    code = CanonicalCode(compute_code_lengths(np.bincount(ids), max_bits))
    data, checkpoints = code.encode(ids)
    assert np.array_equal(code.decode(data, checkpoints, 0, size), ids)
    start = (size - 1) // IDS_PER_BLOCK * IDS_PER_BLOCK
    byte_offset = checkpoints[-1] // 8
    assert np.array_equal(
        code.decode(bytes(byte_offset) + data[byte_offset:], checkpoints, start, size),
        ids[start:],
    )
