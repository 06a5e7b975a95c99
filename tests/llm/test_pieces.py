"""Tests for SentencePiece token IDs, decoded text and source offsets against the ``sentencepiece`` library."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from metricboard.llm.normalizer import Normalizer
from metricboard.llm.pieces import decode_pieces, encode_pieces
from metricboard.llm.queries import PIECE_TOKENIZER, tokenizer_path
from metricboard.llm.words import utf8_bytes
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_ROWS, documents

_RNG = random.Random(3)
_TEXT_FRAGMENTS = [*"   ▁ab\t\n\x01ﬁ①㍿ｶﾞ¨　​", "é", "각", "Ǻ", "word"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(_RNG.choices(_TEXT_FRAGMENTS, k=_RNG.randrange(9))) for _ in range(1500)),
]


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    """Return paths to the base model and a variant with the library's compiled NFKC map and extra-whitespace removal."""
    base_path = Path(tokenizer_path(PIECE_TOKENIZER))
    nfkc_path = tmp_path_factory.mktemp("pieces") / "nfkc.model"
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc", **options
    ).serialized_normalizer_spec()
    header = bytes(
        [
            3 << 3 | 2,
            len(spec) & 0x7F | 0x80,
            len(spec) >> 7 & 0x7F | 0x80,
            len(spec) >> 14,
        ]
    )
    nfkc_path.write_bytes(base_path.read_bytes() + header + spec)
    return {"plain": str(base_path), "nfkc": str(nfkc_path)}


@pytest.mark.parametrize("model", ["plain", "nfkc"])
def test_ids_and_decoded_text_match_reference(spark, models, model):
    reference = SentencePieceProcessor(model_file=models[model])
    rows = [*EDGE_CASE_ROWS, *enumerate(TEXTS, 100)]
    encoded = encode_pieces(
        documents(spark, rows), models[model], decode=True
    ).collect()
    expected = [
        (
            doc_id,
            ids := reference.encode(text or "", add_eos=True),
            reference.decode(ids),
        )
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids, row.decoded) for row in encoded], expected)
    assert all(
        len(row.offsets) == len(row.ids) + 1 and row.offsets == sorted(row.offsets)
        for row in encoded
    )


@pytest.mark.parametrize("model", ["plain", "nfkc"])
def test_normalizer_alignment_matches_reference(models, model):
    reference = SentencePieceProcessor(model_file=models[model])
    results = Normalizer(Path(models[model]).read_bytes()).normalize(
        utf8_bytes(pa.array(TEXTS))
    )
    for text, normalized, alignment in zip(
        TEXTS, *(rows.to_arrow().to_pylist() for rows in results)
    ):
        expected, offsets = reference.normalize(text.encode(), with_offsets=True)
        assert bytes(normalized) == expected and (
            alignment == offsets or not expected
        ), text


def test_offsets_map_pieces_to_source_bytes(spark, models):
    text = "  ﬁne  café \U0001f9a9"
    reference = SentencePieceProcessor(model_file=models["nfkc"])
    row = encode_pieces(documents(spark, [(1, text)]), models["nfkc"]).first()
    source_spans = [
        text.encode()[start:end].decode() for start, end in pairwise(row.offsets)
    ]
    assert reference.id_to_piece(row.ids) == [
        "▁fine",
        "▁café",
        "▁",
        "<0xF0>",
        "<0x9F>",
        "<0xA6>",
        "<0xA9>",
        "</s>",
    ]
    assert source_spans == ["ﬁne", "  café", " ", "", "", "", "\U0001f9a9", ""]


def test_decodes_stored_ids(spark, models):
    encoded = encode_pieces(
        documents(spark, [(1, "Héllo  🙂\nworld")]), models["plain"], add_end=False
    )
    edge_cases = spark.sql("VALUES (2, NULL), (3, array()), (NULL, array(NULL, 2))")
    decoded = decode_pieces(
        encoded.select("doc_id", "ids").union(edge_cases), models["plain"]
    )
    assert_same_rows(
        decoded.collect(), [(1, "Héllo  🙂\nworld"), (2, ""), (3, ""), (None, "")]
    )


def test_empty_input(spark, models):
    assert encode_pieces(documents(spark, []), models["plain"]).isEmpty()
