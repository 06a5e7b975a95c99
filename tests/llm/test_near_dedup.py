"""Tests for BagMinHash against exact weighted Jaccard similarity, and clustering against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from metricboard.llm.bag_minhash import compute_bag_signatures
from metricboard.llm.near_dedup import cluster_near_duplicates
from metricboard.llm.ragged import Ragged
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, make_text, words


def brute_force_clusters(rows):
    bags = {
        doc_id: Counter(zip(*(text.split()[offset:] for offset in range(5))))
        for doc_id, text in rows
    }
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for left, right in combinations(bags, 2):
        if 9 * (bags[left] & bags[right]).total() >= 4 * (
            bags[left].total() + bags[right].total()
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), doc_id != min(members))
        for doc_id, members in clusters.items()
    ]


def compute_signatures(*bags, size):
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return compute_bag_signatures(
        Ragged.of_lists(list(map(list, bags)), np.uint64), weights, size
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 3}, {1: 4}),
        ({1: 700, 2: 5}, {1: 1000, 3: 90}),
        ({1: 1}, {2: 1}),
        ({n: n % 7 + 1 for n in range(3000)}, {n: n % 5 + 1 for n in range(500, 3500)}),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    exact = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    left_sig, right_sig = compute_signatures(one, other, size=10_000)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        exact, abs=4 * np.sqrt(exact * (1 - exact) / 10_000)
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {5: 2, 9: 1}
    large_bag = dict.fromkeys(range(50_000), 1)
    assert np.array_equal(
        compute_signatures(bag, size=160)[0],
        compute_signatures(large_bag, bag, size=160)[1],
    )


def test_clusters_match_brute_force_for_stars_chains_and_shared_passages(spark):
    rng, texts = random.Random(5), []
    for n in range(120):
        variant = words(100, "star")
        for _ in range(rng.randrange(5)):
            variant[rng.randrange(0, 100, 9)] = f"edit{rng.randrange(2)}"
        texts.append(" ".join(variant))
    texts += [
        " ".join(words(400, "chain")[start : start + 100]) for start in range(0, 300, 9)
    ]
    texts += [
        f"{make_text(90, 'passage')} {make_text(rng.randrange(8, 40), n)}"
        for n in range(60)
    ]
    # Cover pairs at and just below the similarity threshold, and identical shingle sets with different counts.
    texts += [
        make_text(44, "at"),
        make_text(54, "at"),
        make_text(43, "below"),
        make_text(54, "below"),
    ]
    texts += ["la " * 30, "la " * 35, "la " * 90]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    assert 40 < sum(not is_duplicate for *_, is_duplicate in expected) < 120
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)).collect(), expected
    )


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT[20_000:].upper()),
        (9, " short.\n"),
        (10, "Short too."),
        (None, "no id"),
    ]
    originals = [(doc_id, doc_id, False) for doc_id in (-7, 1, 4, 5, 5, 6, 6, 10, None)]
    duplicates = [
        (*pair, True)
        for pair in ((2, 1), (3, 1), (None, 1), (None, 5), (8, 4), (9, -7))
    ]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)).collect(),
        originals + duplicates,
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
