"""Tests for substring deduplication against a brute-force reference that checks every window."""

import random
from collections import defaultdict

import pytest

from metricboard.llm.substring_dedup import dedup_substrings
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, make_text


def brute_force_substring_dedup(rows, window):
    tokenized = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = defaultdict(lambda: float("inf"))
    for sort_key, words in tokenized:
        for ngram in zip(*(words[offset:] for offset in range(window))):
            first_seen[ngram] = min(first_seen[ngram], sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, tokenized):
        starts = (
            i
            for i in range(len(words) - window + 1)
            if first_seen[tuple(words[i : i + window])] < sort_key
        )
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()


@pytest.mark.parametrize(
    ("window", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyz"), (11, "ab")]
)
def test_matches_brute_force_on_graphs_with_branches_and_cycles(
    spark, window, alphabet
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(60))))
        for doc_id in rng.sample(range(1000), 80)
    ]
    rows += [
        (2000, "a " * 40),
        (2001, "a " * 25),
        (2002, "a b " * 30),
        (2003, "b a " * 30),
        (2004, rows[0][1]),
    ]
    result = dedup_substrings(documents(spark, rows), window=window).drop("removed")
    assert_same_rows(result.collect(), list(brute_force_substring_dedup(rows, window)))


def test_edge_case_rows_and_passages_near_window_size(spark):
    passage = make_text(50, "passage")
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{passage} {make_text(9, 20)} {passage}"),
        (
            21,
            f"x y\t{passage.replace(' ', ' \r\n\x0b')}\x0cz {LONG_TEXT[-9000:].partition(' ')[2]}",
        ),
        (
            22,
            f"{make_text(9, 22)} {passage.rpartition(' ')[0]} {make_text(9, 23)} {passage.title()}",
        ),
    ]
    result = dedup_substrings(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:4] for row in result], list(brute_force_substring_dedup(rows, 50))
    )
    (mixed_whitespace_row,) = (row for row in result if row.doc_id == 21)
    assert mixed_whitespace_row.removed == [(1, 51), (52, mixed_whitespace_row.n_words)]


def test_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).isEmpty()
