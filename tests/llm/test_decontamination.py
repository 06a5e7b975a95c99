"""Tests for benchmark contamination detection. All questions are synthetic."""

import random

import pytest

from metricboard.errors import SettingError
from metricboard.llm import bloom, decontamination
from metricboard.llm.decontamination import find_contamination
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    documents,
    make_text,
)

QUESTION_TEMPLATE = "{a} walks {x} {u} to school and {b} walks {y} {u} more than {c} does. How many {u} does {d} walk in all?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    a="Alice", b="Bob", c="Alice", d="Bob", x=3, y=5, u="miles"
)
NUMERIC_TEXT = " ".join(map(str, range(100, 120)))
SHORT_BENCHMARK_ITEM = "which river is the longest one in the world"


def surround_with_filler(text):
    return f"{make_text(30, 'before')}. {text} {make_text(30, 'after')}"


@pytest.fixture(scope="module")
def benchmark(spark):
    too_short = [(4, None), (5, ""), (6, "to school")]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, NUMERIC_TEXT),
        (3, SHORT_BENCHMARK_ITEM),
        (None, DUPLICATE_TEXT),
        *too_short,
    ]
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_flags_only_copies_and_consistent_rewrites(spark, benchmark):
    substitutions = dict(
        a="Mary Ann",
        b="Kofi",
        c="Mary Ann",
        d="Kofi",
        x="1,200.5",
        y="twenty-one",
        u="km",
    )
    cases = {
        surround_with_filler(BENCHMARK_ITEM): (True, 1, False),
        surround_with_filler(BENCHMARK_ITEM.upper().replace(" ", " \n ")): (
            True,
            1,
            False,
        ),
        f"{LONG_TEXT} {BENCHMARK_ITEM.lower()}": (True, 1, False),
        surround_with_filler(" ".join(BENCHMARK_ITEM.split()[3:17])): (True, 1, False),
        surround_with_filler(QUESTION_TEMPLATE.format(**substitutions)): (
            True,
            1,
            True,
        ),
        surround_with_filler(NUMERIC_TEXT): (True, 2, False),
        SHORT_BENCHMARK_ITEM: (True, 3, False),
        surround_with_filler(
            QUESTION_TEMPLATE.format(**{**substitutions, "c": "Zoe"})
        ): (False, None, False),
        surround_with_filler(
            QUESTION_TEMPLATE.format(**{**substitutions, "a": "Kofi", "c": "Kofi"})
        ): (False, None, False),
        surround_with_filler(" ".join(BENCHMARK_ITEM.split()[3:15])): (
            False,
            None,
            False,
        ),
        surround_with_filler(" ".join(map(str, range(300, 320)))): (False, None, False),
        surround_with_filler(
            BENCHMARK_ITEM.replace("walks", "drives").replace("many", "few")
        ): (False, None, False),
    }
    result = find_contamination(
        documents(spark, list(enumerate(cases))), benchmark
    ).orderBy("doc_id")
    assert result.select(
        "contaminated", "item_id", "reparameterised"
    ).collect() == list(cases.values())


def test_edge_case_rows_with_saturated_bloom_filter(spark, benchmark, monkeypatch):
    monkeypatch.setattr(bloom, "MOST_WORDS", 1)
    result = find_contamination(documents(spark, EDGE_CASE_ROWS), benchmark)
    expected = [
        (doc_id, text == DUPLICATE_TEXT, None, 60 * (text == DUPLICATE_TEXT), False)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result.collect(), expected)


def test_empty_inputs(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert (
        not find_contamination(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )


def test_rejects_zero_window_size(spark, benchmark):
    with pytest.raises(SettingError):
        find_contamination(documents(spark, []), benchmark, window=0)


# Trailing commas prevent adjacent values from being merged into a single slot.
SLOT_KINDS = {
    "1,": "number",
    "2,": "number",
    "Ann,": "name",
    "Bob,": "name",
    "km,": "unit",
    "kg,": "unit",
}


def template(tokens):
    n_literals = sum(token not in SLOT_KINDS for token in tokens)
    return (
        [SLOT_KINDS.get(token, token) for token in tokens]
        if n_literals >= 3
        else tokens
    )


def brute_force_matches(text, item, window, min_tokens):
    def matched_positions(shift, transform):
        starts = range(max(-shift, 0), min(len(item), len(text) - shift) - window + 1)
        match_starts = (
            i
            for i in starts
            if transform(item[i : i + window])
            == transform(text[shift + i : shift + i + window])
        )
        return {i + offset for i in match_starts for offset in range(window)}

    for shift in range(-len(item), len(text)):
        templated, verbatim = matched_positions(shift, template), matched_positions(
            shift, list
        )
        bindings = {
            (item[i], text[shift + i]) for i in templated if item[i] in SLOT_KINDS
        }
        names = [value for _, value in bindings if SLOT_KINDS[value] == "name"]
        matched = (
            templated
            if len(dict(bindings)) == len(bindings) and len(set(names)) == len(names)
            else verbatim
        )
        if len(matched) >= min(min_tokens, len(item)):
            yield len(matched), matched == verbatim


def test_dense_overlapping_matches_equal_brute_force(spark):
    rng = random.Random(7)

    def random_tokens(min_length, max_length, pool):
        return rng.choices(pool, k=rng.randint(min_length, max_length))

    def randomize_slots(item):
        values = {
            kind: [value for value in SLOT_KINDS if SLOT_KINDS[value] == kind]
            for kind in SLOT_KINDS.values()
        }
        return [
            rng.choice(values[SLOT_KINDS[token]]) if token in SLOT_KINDS else token
            for token in item
        ]

    pool = [*["red", "blue", "green"] * 7, *SLOT_KINDS]
    items = [random_tokens(6, 16, pool) for _ in range(8)]
    texts = [random_tokens(0, 90, pool + ["other"] * (i % 9)) for i in range(120)]
    for text in texts[::2]:
        position = rng.randint(0, len(text))
        text[position:position] = randomize_slots(rng.choice(items))[
            rng.randint(0, 3) :
        ]
    variants = [
        (i, variant)
        for i, item in enumerate(items)
        for variant in (item, [word.lower() for word in item])
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (*match, i)
            for i, variant in variants
            for match in brute_force_matches(text, variant, 4, 7)
        ]
        n_matched, is_verbatim, item_id = max(matches, default=(0, True, None))
        expected.append((doc_id, bool(matches), item_id, n_matched, not is_verbatim))
    assert {(row[1], row[4]) for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }

    docs, questions = (
        documents(spark, list(enumerate(map(" ".join, rows))))
        for rows in (texts, items)
    )
    matches = find_contamination(
        docs, questions.withColumnRenamed("doc_id", "item_id"), window=4, min_tokens=7
    )
    assert_same_rows(matches.collect(), expected)


def test_common_phrase_and_repetitive_text_do_not_cause_join_explosion(
    spark, monkeypatch
):
    hit_counts = []
    original_consistent_matches = decontamination._consistent_matches

    def spy_consistent_matches(hits, *args):
        hit_counts.append(hits.count())
        return original_consistent_matches(hits, *args)

    monkeypatch.setattr(decontamination, "_consistent_matches", spy_consistent_matches)
    phrase = "which of the following statements best describes the"
    items = [
        *((i, f"{phrase} {make_text(12, i)}") for i in range(300)),
        (300, "echo " * 30),
    ]
    clean_rows = [
        (i, f"{make_text(i % 50, -i)} {phrase} {make_text(9, -i)}")
        for i in range(2, 1000)
    ]
    docs = documents(
        spark,
        [(0, "echo " * 200_000), (1, surround_with_filler(items[17][1])), *clean_rows],
    )
    result = find_contamination(
        docs, documents(spark, items).withColumnRenamed("doc_id", "item_id")
    )
    assert_same_rows(
        result.where("contaminated").collect(),
        [(0, True, 300, 30, False), (1, True, 17, 20, False)],
    )
    assert hit_counts[0] < 5000
