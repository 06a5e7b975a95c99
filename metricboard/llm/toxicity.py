"""Score toxicity with a string-kernel support vector machine (SVM) trained on labelled sentences.

The kernel between two sentences is the sum of the subsequence kernel over their word pairs. With Nyström landmarks
the SVM is linear and a sentence's margin is a sum over its words, so scoring evaluates the kernel only once per
distinct word. The margins of a document's sentences are calibrated into a single probability.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import cycle
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from metricboard.llm.corpus import materialize, select_texts
from metricboard.llm.linear_models import fit_logistic, fit_svm, sigmoid
from metricboard.llm.ragged import Ragged
from metricboard.llm.string_kernel import LandmarkKernel
from metricboard.llm.tasks import Columns, map_texts
from metricboard.llm.words import WordCache, as_list, hash_pair, split_words

THRESHOLD = 0.3

# Longer sentences are scored in chunks so that the weights of harmless words cannot accumulate.
_SENTENCE_WORDS = 24

# G statistic and rate ratio thresholds for a cue: a word that identifies the toxic sentences in a toxic document.
_CUE_SIGNIFICANCE, _CUE_RATIO = 15.0, 10.0

# A word too rare to qualify as a cue can use the pooled G statistic of all words sharing a prefix of these lengths.
_STEM_LENGTHS = (4, 5, 6)

# Data augmentation: the minimum cue score, and the number of obfuscated variants (one inserted letter) per cue.
_CLEAR_CUE, _DISGUISES = 100.0, 24

_SENTENCES_PER_BATCH = 2048

# Matches the space between two standalone letters, as in "i d i o t".
_LETTER_SPACING_PATTERN = r" (?=\p{L}(?![\p{L}\p{N}]))(?<=(?<![\p{L}\p{N}'])\p{L} )"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted SVM and calibration parameters.

    A sentence's margin is ``bias`` plus its words' similarities to the ``landmarks``, weighted by ``coefficients``.
    """

    landmarks: tuple[str, ...]
    coefficients: tuple[float, ...]
    bias: float
    calibration: tuple[float, ...]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 4000,
    max_chars: int = 4_000_000,
    max_sentences: int = 21_000,
    landmarks: int = 384,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Training uses a bounded random sample: at most ``max_documents`` whole documents and ``max_chars`` characters
    per class, and at most ``max_sentences`` of their sentences. Labels may apply to single sentences or whole
    documents. All sentences in a clean document are treated as clean. In a toxic document, sentences containing a
    word typical of toxic documents are treated as toxic, falling back to the highest-scoring sentence.

    Label rows containing a null are ignored, conflicting labels resolve to 1, and duplicate texts count once.
    Unless both classes contain words, the model gives a constant score: 1 if only toxic texts were seen, otherwise 0.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = _sample_training_data(
        select_texts(docs), doc_labels, max_documents, max_chars
    )
    toxic_prior = doc_labels.agg(avg(col("toxic").cast("int"))).first()[0]
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    return _fit_model(
        _TokenizedSentences.of(sample["text"].combine_chunks()),
        is_toxic,
        toxic_prior,
        max_sentences,
        landmarks,
        cost,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each row, without a shuffle.

    The score depends only on the text, which is never truncated. Case, punctuation inside words ("i.d.i.o.t") and
    spaces between single letters are ignored; inserted letters are handled by the kernel. Texts without words,
    including nulls, score 0. Duplicate rows and null ids are kept, and other columns are ignored.
    """
    return _score_rows(select_texts(docs), model, "doc_id")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns. Null and empty texts are kept."""
    df = docs.select(
        struct("*").alias("row"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    return _score_rows(df, model, "row").where(col("score") < threshold).select("row.*")


@dataclass(frozen=True)
class _TokenizedSentences:
    """Texts split into sentences of dictionary-encoded words.

    ``words`` has one row of ``vocabulary`` indices per sentence; ``texts`` has one row of sentence indices per text.
    """

    vocabulary: pa.Array
    words: Ragged
    texts: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedSentences:
        tokens = split_words(pc.replace_substring(texts, "\n", " . "))
        raw = tokens.values.dictionary_encode()
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(raw.dictionary, r"[^\pL\pN]+", "")
        ).dictionary_encode()
        raw_indices = raw.indices.to_numpy()
        word_ids = normalized.indices.to_numpy()[raw_indices]

        is_sentence_start = np.zeros(len(word_ids) + 1, bool)
        is_sentence_start[1:] = pc.match_substring_regex(
            raw.dictionary, "[.!?]$"
        ).to_numpy(zero_copy_only=False)[raw_indices]
        is_sentence_start[tokens.bounds] = True
        is_sentence_start[:-1] = (
            Ragged(word_ids, np.flatnonzero(is_sentence_start)).positions()
            % _SENTENCE_WORDS
            == 0
        )
        sentence_offsets = np.flatnonzero(is_sentence_start)
        is_word = (pc.binary_length(normalized.dictionary).to_numpy() > 0)[word_ids]
        words = Ragged(word_ids, sentence_offsets).where(
            is_word & (is_sentence_start[:-1] | (word_ids != np.roll(word_ids, 1)))
        )
        sentences_by_text = Ragged(
            np.arange(len(words)), np.searchsorted(sentence_offsets, tokens.bounds)
        ).where(words.lengths() > 0)
        return cls(
            normalized.dictionary,
            words.take(sentences_by_text.values),
            sentences_by_text.holding(np.arange(len(sentences_by_text.values))),
        )

    def fold(self, word_values: np.ndarray, ufunc: np.ufunc) -> np.ndarray:
        """Look up each word in ``word_values`` and reduce the values per sentence with ``ufunc``."""
        return self.words.holding(word_values[self.words.values]).reduce(ufunc)

    def evidence(self, word_weights: np.ndarray, bias: float) -> np.ndarray:
        """Return calibration features per text: intercept, maximum sentence toxicity, total toxicity and length.

        Length is scaled by the maximum toxicity, which lets calibration correct for chance matches in long texts.
        """
        margins = self.texts.holding(self.fold(word_weights, np.add) + bias)
        max_toxicity = sigmoid(4 * margins.reduce(np.maximum, empty=bias))
        total_toxicity = margins.holding(np.clip(margins.values + 0.5, 0, 3)).reduce(
            np.add
        )
        log_length = np.log1p(
            self.texts.holding(self.words.lengths()).reduce(np.add) / 100
        )
        return np.column_stack(
            [
                np.ones(len(total_toxicity)),
                max_toxicity,
                np.log1p(total_toxicity),
                max_toxicity * log_length,
            ]
        )


class _ToxicityScorer:
    """Per-task toxicity scorer that caches the weight of each distinct word."""

    def __init__(self, model: ToxicityModel) -> None:
        kernel = LandmarkKernel(model.landmarks)
        coefficients = np.array(model.coefficients, np.float32)
        self._model = model
        self._lexicon = WordCache(
            lambda words: Ragged.singles(kernel.weigh(as_list(words), coefficients))
        )

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        sentences = _TokenizedSentences.of(batch["text"])
        weights = self._lexicon.expand(Ragged.singles(sentences.vocabulary)).values
        scores = sigmoid(
            (
                sentences.evidence(weights, self._model.bias) * self._model.calibration
            ).sum(axis=1)
        )
        return [np.where(sentences.texts.lengths() > 0, scores, 0.0)]


def _score_rows(df: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    return map_texts(
        df.withColumn("text", _collapse_spaced_letters("text")),
        partial(_ToxicityScorer, model),
        "score double",
        keep=[keep],
    )


def _collapse_spaced_letters(text_col: str) -> Column:
    return regexp_replace(text_col, _LETTER_SPACING_PATTERN, "")


def _sample_training_data(
    texts: DataFrame, doc_labels: DataFrame, max_documents: int, max_chars: int
) -> pa.Table:
    """Collect ``text`` and ``toxic`` for the training sample, in an order that is independent of partitioning.

    Ids are sampled first. Since an id can have any number of rows, their distinct texts are sampled again using only
    hashes and lengths. This limits each broadcast, and the running sum, to ``2 * max_documents`` narrow rows.
    """

    def sample_per_class(df: DataFrame, *sort_keys: str) -> DataFrame:
        toxic, clean = (
            df.where(condition).orderBy(*sort_keys).limit(max_documents)
            for condition in ("toxic", "NOT toxic")
        )
        return toxic.union(clean)

    labelled = texts.join(
        broadcast(
            sample_per_class(doc_labels.withColumn("lot", xxhash64("doc_id")), "lot")
        ),
        "doc_id",
    )
    labelled = labelled.withColumns(
        {"text_hash": xxhash64("text"), "length": F.length("text")}
    )
    labelled = materialize(labelled.where(col("length").between(1, max_chars)))
    key_cols = ["lot", "text_hash"]
    cumulative_window = (
        Window.partitionBy("toxic")
        .orderBy(*key_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    text_lengths = sample_per_class(
        labelled.select("toxic", *key_cols, "length").distinct(), *key_cols
    )
    sampled_keys = text_lengths.select(
        *key_cols, F.sum("length").over(cumulative_window).alias("chars")
    ).where(col("chars") <= max_chars)
    sampled_texts = (
        labelled.join(broadcast(sampled_keys), key_cols)
        .select("text", "toxic", "chars")
        .distinct()
    )
    sample = sampled_texts.withColumn(
        "text", _collapse_spaced_letters("text")
    ).toArrow()
    return sample.sort_by([("toxic", "ascending"), ("chars", "ascending")])


def _fit_model(
    sentences: _TokenizedSentences,
    is_toxic: np.ndarray,
    toxic_prior: float,
    max_sentences: int,
    n_landmarks: int,
    cost: float,
) -> ToxicityModel:
    is_first_occurrence, is_original = _deduplication_masks(sentences, is_toxic)
    if len(set(is_toxic[is_original])) < 2:
        return ToxicityModel(
            (),
            (),
            -1.0,
            (np.inf if is_toxic[is_original].any() else -np.inf, 0.0, 0.0, 0.0),
        )

    text_indices = sentences.texts.owners()
    vocabulary = np.array(as_list(sentences.vocabulary), object)
    toxic_counts, clean_counts = (
        _document_frequencies(sentences, is_original & class_mask)
        for class_mask in (is_toxic, ~is_toxic)
    )
    word_scores = _word_toxicity_scores(
        sentences.vocabulary, toxic_counts, clean_counts
    )
    cue_indices = _top_k_indices(word_scores, n_landmarks // 2)
    cue_similarity = _max_cue_similarity(vocabulary, cue_indices, clean_counts > 0)
    # To reduce false positives, the other landmarks are clean words: those most similar to a cue and the most frequent.
    hard_negatives = _top_k_indices(
        cue_similarity**2 * np.sqrt(clean_counts), n_landmarks * 3 // 8
    )
    clean_landmarks = vocabulary[
        np.setdiff1d(
            np.concatenate(
                [hard_negatives, _top_k_indices(clean_counts, n_landmarks // 8)]
            ),
            cue_indices,
        )
    ]
    kernel = LandmarkKernel([*vocabulary[cue_indices], *clean_landmarks])

    sentence_scores = sentences.fold(word_scores, np.maximum)
    thresholds = np.minimum(
        sentences.texts.holding(sentence_scores).reduce(np.maximum), _CUE_SIGNIFICANCE
    )
    is_eligible = is_first_occurrence & is_original[text_indices]
    positives = np.flatnonzero(
        is_eligible
        & is_toxic[text_indices]
        & (sentence_scores >= thresholds[text_indices])
        & (sentence_scores > 0)
    )[: max_sentences // 3]
    # Select hard negatives: clean sentences far from every cue would not become support vectors.
    negative_priority = (is_eligible & ~is_toxic[text_indices]) * (
        1 + sentences.fold(cue_similarity, np.maximum)
    )
    train_sentences = sentences.words.take(
        np.concatenate(
            [
                positives,
                _top_k_indices(negative_priority, max_sentences - len(positives)),
            ]
        )
    )

    # Augment the training set with obfuscated cues and clean landmarks as single-word sentences.
    obfuscated = _obfuscate_words(
        vocabulary[cue_indices[word_scores[cue_indices] >= _CLEAR_CUE]]
    )
    extra_words = np.array([*obfuscated, *clean_landmarks, ""], object)
    whitening = kernel.whitening()
    datasets = (
        (train_sentences, vocabulary),
        (Ragged.singles(np.arange(len(extra_words))), extra_words),
    )
    features = np.vstack(
        [_sentence_features(*dataset, kernel, whitening) for dataset in datasets]
    )
    is_positive = np.concatenate(
        [
            np.arange(len(train_sentences)) < len(positives),
            np.arange(len(extra_words)) < len(obfuscated),
        ]
    )
    weights = fit_svm(features, is_positive, cost)
    coefficients = whitening @ weights[1:]
    bias = float(weights[0])

    calibration_features = sentences.evidence(
        kernel.weigh(vocabulary, coefficients), bias
    )[is_original]
    labels = is_toxic[is_original]
    sample_weights = np.where(
        labels, toxic_prior / labels.mean(), (1 - toxic_prior) / (1 - labels.mean())
    )
    calibration = fit_logistic(
        calibration_features, labels, sample_weights, penalty=0.03
    )
    return ToxicityModel(
        tuple(kernel.landmarks),
        tuple(coefficients.tolist()),
        bias,
        tuple(calibration.tolist()),
    )


def _deduplication_masks(
    sentences: _TokenizedSentences, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each sentence's first occurrence in its class and for texts made mostly of first occurrences."""
    words = sentences.words
    hashes = words.holding(
        hash_pair(
            words.values.astype(np.uint64), words.positions().astype(np.uint64) + 1
        )
    )
    is_first_occurrence = np.zeros(len(words), bool)
    is_first_occurrence[
        np.unique(
            hashes.reduce(np.add) + is_toxic[sentences.texts.owners()],
            return_index=True,
        )[1]
    ] = True
    net_new_words = sentences.texts.holding(
        np.where(is_first_occurrence, 1, -1) * words.lengths()
    ).reduce(np.add)
    return is_first_occurrence, net_new_words > 0


def _document_frequencies(
    sentences: _TokenizedSentences, text_mask: np.ndarray
) -> np.ndarray:
    """Return each word's document frequency among the texts selected by ``text_mask``."""
    vocab_size = len(sentences.vocabulary)
    text_indices = sentences.texts.owners()[sentences.words.owners()]
    pairs = np.sort(
        (text_indices * vocab_size + sentences.words.values)[text_mask[text_indices]]
    )
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) > 0] % vocab_size, minlength=vocab_size
    )


def _word_toxicity_scores(
    vocabulary: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word with ``_g_statistic``. Its stems can raise a nonzero score up to ``_CUE_SIGNIFICANCE``."""
    scores = _g_statistic(toxic_counts, clean_counts)
    for length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        stem_scores = _g_statistic(
            np.bincount(stem_ids, toxic_counts), np.bincount(stem_ids, clean_counts)
        )[stem_ids]
        scores = np.maximum(
            scores, np.minimum(stem_scores, _CUE_SIGNIFICANCE) * (scores > 0)
        )
    return scores


def _g_statistic(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Return the G statistic for words whose toxic-to-clean rate ratio exceeds ``_CUE_RATIO``, and 0 for the rest."""
    toxic_fraction = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    total = np.maximum(toxic_counts + clean_counts, 1)
    classes = ((toxic_counts, toxic_fraction), (clean_counts, 1 - toxic_fraction))
    statistic = 2 * sum(
        count * np.log(np.maximum(count, 1) / (total * expected))
        for count, expected in classes
    )
    return statistic * (
        toxic_counts / toxic_fraction > _CUE_RATIO * clean_counts / (1 - toxic_fraction)
    )


def _max_cue_similarity(
    vocabulary: np.ndarray, cue_indices: np.ndarray, word_mask: np.ndarray
) -> np.ndarray:
    """Return the maximum similarity to any cue for words selected by ``word_mask``, and 0 for the rest."""
    max_similarity = np.zeros(len(vocabulary))
    blocks = LandmarkKernel(vocabulary[cue_indices]).similarities(vocabulary[word_mask])
    max_similarity[word_mask] = np.concatenate(
        [block.max(axis=1, initial=0) for block in blocks]
    )
    return max_similarity


def _obfuscate_words(words: Iterable[str]) -> list[str]:
    letters = cycle(ascii_lowercase)
    insertion_points = (
        (word, 1 + i * (len(word) - 1) // _DISGUISES)
        for word in words
        for i in range(_DISGUISES)
    )
    return [
        word[:position] + next(letters) + word[position:]
        for word, position in insertion_points
    ]


def _sentence_features(
    words: Ragged, vocabulary: np.ndarray, kernel: LandmarkKernel, whitening: np.ndarray
) -> np.ndarray:
    """Return one row per sentence: an intercept followed by the sum of its words' Nyström features."""
    features = np.ones((len(words), 1 + whitening.shape[1]), np.float32)
    for row_indices in np.split(
        np.arange(len(words)),
        range(_SENTENCES_PER_BATCH, len(words), _SENTENCES_PER_BATCH),
    ):
        batch = words.take(row_indices)
        unique_ids, inverse = np.unique(batch.values, return_inverse=True)
        similarities = np.vstack(list(kernel.similarities(vocabulary[unique_ids])))
        lengths = batch.lengths()
        sums = np.zeros((len(row_indices), len(whitening)), np.float32)
        for position in range(lengths.max(initial=0)):
            active_rows = np.flatnonzero(lengths > position)
            sums[active_rows] += similarities[
                inverse[batch.bounds[active_rows] + position]
            ]
        features[row_indices, 1:] = sums @ whitening
    return features


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest positive scores, breaking ties by lowest index."""
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return top_indices[scores[top_indices] > 0]
