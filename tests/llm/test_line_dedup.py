"""Tests for boilerplate removal by line-level deduplication."""

from metricboard.llm.line_dedup import dedup_lines, drop_common_lines
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    documents,
)


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(spark):
    rows = [
        (1, "Menu\nÉ\n\nown\n menu"),
        (2, "\x0bMENU \r\né\n"),
        (3, "menu"),
        (4, "menu \nme nu\né\n\nx\nx\nx"),
    ]
    assert_same_rows(
        dedup_lines(documents(spark, rows), min_documents=3).collect(),
        [(1, 5, 2, "É\n\nown"), (2, 3, 1, "é\n"), (3, 1, 1, ""), (4, 7, 0, rows[3][1])],
    )


def test_preserves_edge_case_rows_and_counts_duplicate_rows_once(spark):
    def expected_rows(dropped_line):
        rows = ((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
        return [
            (
                (doc_id, 1, 1, "")
                if text == dropped_line
                else (doc_id, text.count("\n") + 1, 0, text)
            )
            for doc_id, text in rows
        ]

    docs = documents(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        dedup_lines(docs, min_documents=3).collect(), expected_rows("nothing")
    )
    assert_same_rows(
        dedup_lines(docs, min_documents=2).collect(), expected_rows(DUPLICATE_TEXT)
    )


def test_preserves_other_columns_and_updates_n_chars(spark):
    rows = [(1, "ad\n" * 50_000 + "é"), (2, "ad"), (3, None), (4, "story")]
    docs = documents(spark, rows).selectExpr("*", "-1 AS n_chars")
    cleaned = drop_common_lines(docs, min_documents=2)
    assert cleaned.dtypes == docs.dtypes
    expected = [(1, "é", 1), (2, "", 0), (3, None, -1), (4, "story", -1)]
    assert_same_rows(
        cleaned.collect(),
        [
            (doc_id, text, *COLLIDING_COLUMNS, n_chars)
            for doc_id, text, n_chars in expected
        ],
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
