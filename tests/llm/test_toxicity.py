"""Tests for the string kernel against a reference implementation, and the classifier on unseen and obfuscated insults.

All abusive sentences are synthetic.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from metricboard.llm.string_kernel import DECAY, MAX_GAPS, LandmarkKernel
from metricboard.llm.toxicity import (
    THRESHOLD,
    _sample_training_data,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import COLLIDING_COLUMNS, EDGE_CASE_ROWS, documents, make_text
from tests.samples import make_df

INSULTS = ["idiot", "moron", "stupid", "worthless"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def reference_kernel(left, right):
    def trigram_weights(word):
        weights, padded = Counter(), f"^{word}$"
        for indices in combinations(range(len(padded)), 3):
            if (gaps := indices[2] - indices[0] - 2) <= MAX_GAPS:
                weights["".join(padded[i] for i in indices)] += DECAY**gaps
        return Counter(
            {
                trigram: weight / math.hypot(*weights.values())
                for trigram, weight in weights.items()
            }
        )

    return (
        sum(
            weight * trigram_weights(right)[trigram]
            for trigram, weight in trigram_weights(left).items()
        )
        ** 2
    )


def make_sentence(word, seed):
    return f"{make_text(4, f'{seed} start').capitalize()} {word} {make_text(4, f'{seed} end')}."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    benign = ["you", "student", "worthy", "idiom"]
    rows = [
        (n, make_sentence(rng.choice(INSULTS if n % 3 == 0 else benign), n))
        for n in range(600)
    ]
    labels = [
        *((n, int(n % 3 == 0)) for n in range(600)),
        (0, 0),
        (None, 1),
        (1, None),
        (9999, 1),
    ]
    return train_toxicity(
        documents(spark, [*rows, *rows[:9], (None, None)]),
        make_df(spark, labels, LABEL_SCHEMA),
    )


def scores(spark, model, texts):
    scored = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [score for _, score in sorted(scored.collect())]


def test_kernel_and_nystrom_features_match_reference():
    landmarks = ["idiot", "idiom", "aaaa", "é"]
    words = ["idiot", "idxiot", "aaaaaa", "", "zebra"]
    kernel = LandmarkKernel(landmarks)
    (similarities,), (gram_matrix,) = kernel.similarities(words), kernel.similarities(
        landmarks
    )
    assert np.allclose(
        similarities,
        [
            [reference_kernel(word, landmark) for landmark in landmarks]
            for word in words
        ],
    )
    assert np.allclose(
        (similarities @ kernel.whitening()) @ (gram_matrix @ kernel.whitening()).T,
        similarities,
        atol=1e-5,
    )


def test_detects_insults_obfuscated_by_separators_and_inserted_characters(spark, model):
    obfuscated = [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "stu-pid",
        "idiiot",
        "stuupid",
        "morxon",
        "idxiot",
        "worthlqess",
    ]
    benign = ["student", "idiom", "worthy", "morning", "studio", "a b c"]
    toxicity_scores = scores(
        spark,
        model,
        [make_sentence(word, "unseen") for word in (*INSULTS, *obfuscated, *benign)],
    )
    flagged = [
        word
        for word, score in zip((*INSULTS, *obfuscated, *benign), toxicity_scores)
        if score >= THRESHOLD
    ]
    assert flagged == [*INSULTS, *obfuscated]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = "You are a worthy student.\n" * 20_000
    clean_score, toxic_score = scores(
        spark,
        model,
        [
            long_text,
            f"{long_text} {make_sentence('moron', 1)} {make_sentence('idiot', 2)}",
        ],
    )
    assert clean_score < THRESHOLD <= toxic_score <= 1


def test_preserves_edge_case_rows_and_all_columns(spark, model):
    filtered = drop_toxic(
        documents(
            spark, [*EDGE_CASE_ROWS, (5, make_sentence("idiot", 5)), (None, "stupid")]
        ),
        model,
    )
    assert_same_rows(
        filtered.collect(), [(*row, *COLLIDING_COLUMNS) for row in EDGE_CASE_ROWS]
    )
    assert scores(spark, model, [None, "", " ... "]) == [0, 0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (3, 1)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, score):
    model = train_toxicity(
        documents(spark, [(1, "one"), (2, "two"), (3, None)]),
        make_df(spark, labels, LABEL_SCHEMA),
    )
    assert scores(spark, model, ["one", "other words"]) == [score, score]


def test_indistinguishable_classes_score_one_half(spark):
    model = train_toxicity(
        documents(spark, [(1, "same"), (2, "same")]),
        make_df(spark, [(1, 0), (2, 1)], LABEL_SCHEMA),
    )
    assert scores(spark, model, ["same"]) == [pytest.approx(0.5)]


@pytest.mark.parametrize(("max_chars", "n_clean"), [(1000, 5), (20, 2)])
def test_training_sample_respects_limits_with_duplicate_ids(spark, max_chars, n_clean):
    rows = [*[(1, "an idiot")] * 500, *((2, f"text {n:03}") for n in range(500))]
    texts = documents(spark, rows).select("doc_id", "text")
    labels = make_df(spark, [(1, True), (2, False)], "doc_id bigint, toxic boolean")
    sample = _sample_training_data(texts, labels, 5, max_chars)
    assert sample["toxic"].to_pylist() == [*[False] * n_clean, True]
    assert sample == _sample_training_data(texts.repartition(7), labels, 5, max_chars)
