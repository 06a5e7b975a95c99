"""Tests for Merkle tree fingerprints against a pure-Python reference implementation."""

from hashlib import sha256

from pyspark.sql.functions import array_except, col, size

from metricboard.llm.fingerprints import (
    changed_paragraphs,
    fingerprint,
    fingerprint_adjacent_docs,
    tree_similarity,
    build_merkle_tree,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.samples import make_df


def reference_merkle_root(text):
    def digest(content):
        return sha256(content.encode()).hexdigest()

    sections, leaves = [], []
    for paragraph in (text or "").split("\n"):
        leaves.append(digest(f"P{paragraph}"))
        if not paragraph or leaves[-1][0] in "01":
            sections, leaves = [*sections, leaves], []
    return digest(
        "R"
        + "".join(
            digest("S" + "".join(section)) for section in [*sections, leaves] if section
        )
    )


def compare_fingerprints(spark, *pairs):
    texts = make_df(spark, list(pairs), "one string, other string")
    left, right = col("one"), col("other")
    trees = texts.select(
        build_merkle_tree(left).alias("one"), build_merkle_tree(right).alias("other")
    )
    n_new_sections = size(array_except("one.sections.hash", "other.sections.hash"))
    return trees.select(
        tree_similarity(left, right), changed_paragraphs(left, right), n_new_sections
    ).collect()


def test_root_hashes_match_reference_for_edge_case_rows(spark):
    roots = fingerprint(documents(spark, EDGE_CASE_ROWS)).select("doc_id", "tree.root")
    assert_same_rows(
        roots.collect(),
        [(doc_id, reference_merkle_root(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_similarity_is_weighted_by_paragraph_length(spark):
    pairs = [
        ("aaaa\nb", "aaaa\nb"),
        (None, ""),
        ("aaaa\nb\nb", "aaaa\ncc"),
        ("aaaa\nb", "b\naaaa"),
    ]
    pairs += [("a", "b"), ("", "b")]
    expected = [
        (1.0, []),
        (1.0, []),
        (8 / 13, [1, 2]),
        (10 / 12, []),
        (0.0, [0]),
        (0.0, [0]),
    ]
    assert [row[:2] for row in compare_fingerprints(spark, *pairs)] == expected


def test_edits_in_long_text_change_only_affected_subtrees(spark):
    paragraphs = LONG_TEXT.split("\n")
    paragraphs.insert(3, "inserted")
    paragraphs[1200] += "!"
    ((similarity, changed, n_new_sections),) = compare_fingerprints(
        spark, ("\n".join(paragraphs), LONG_TEXT)
    )
    assert 0.999 < similarity < 1 and changed == [3, 1200] and 2 <= n_new_sections <= 4


def test_compares_large_documents_without_truncation(spark):
    left, right = (
        "\n".join(map(str, range(start, start + 60_000))) for start in (0, 30_000)
    )
    ((_, changed, _),) = compare_fingerprints(spark, (left, right))
    assert changed == list(range(30_000))


def test_pairs_adjacent_docs_across_ranges_with_wraparound(spark):
    rows = [(n * n - 50, f"text {n}") for n in range(200)]
    pairs = fingerprint_adjacent_docs(documents(spark, rows)).select(
        "doc_id", "next_text", "next_tree.root"
    )
    next_texts = [text for _, text in [*rows[1:], rows[0]]]
    assert_same_rows(
        pairs.collect(),
        [
            (doc_id, text, reference_merkle_root(text))
            for (doc_id, _), text in zip(rows, next_texts)
        ],
    )


def test_each_edge_case_row_has_exactly_one_predecessor(spark):
    pairs = (
        fingerprint_adjacent_docs(documents(spark, EDGE_CASE_ROWS))
        .select("doc_id", "text", "next_text")
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in pairs],
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert sorted(row.text for row in pairs) == sorted(row.next_text for row in pairs)
    assert [row.doc_id for row in pairs if row.next_text == "Short."] == [None]


def test_single_row_and_empty_input(spark):
    assert (
        fingerprint_adjacent_docs(documents(spark, [(1, "alone")])).first().next_text
        == "alone"
    )
    assert fingerprint_adjacent_docs(documents(spark, [])).isEmpty()
