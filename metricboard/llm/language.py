"""Identify the language of web pages by applying Bayes' rule to their text, markup and URL.

P(language | page) is proportional to:

    P(text | language) * P(declared language | language) * P(language | host, domain, suffix)

The first factor is a naive Bayes model of byte trigrams. The other two are estimated from the input pages by summing
their text-only probabilities, which downweights languages that page templates declare by default.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    from_json,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from metricboard.errors import DataError
from metricboard.llm.corpus import materialize
from metricboard.llm.ragged import Ragged
from metricboard.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    split_batches,
)
from metricboard.llm.words import utf8_bytes
from metricboard.session import apply_defaults

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs that have a single dominant language.
TLDS_BY_LANGUAGE = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

# Prior probabilities that a language declaration and a country-code TLD, respectively, indicate the true language.
_DECLARATION_TRUST, _SUFFIX_TRUST = 0.9, 0.8

_BUCKET_BITS = 16
_NON_CONTENT_PATTERN = r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}$))?\.[^.]+)$"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log probabilities of each trigram hash bucket, with one row per entry in ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting ``text`` trigrams per ``lang``, using only the primary subtag ("en-US" is "en").

    Rows without text or a parseable language are ignored, and duplicate rows each count. If no rows are usable, the
    model contains only "und". Model size is bounded at 65,536 values for each of up to ``MAX_LANGUAGES`` languages.
    """
    apply_defaults(docs.sparkSession)
    lang_code = regexp_extract(
        F.lower(col("lang").cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    labelled = docs.select(lang_code.alias("lang"), col("text").cast("string")).where(
        "lang != '' AND text IS NOT NULL"
    )
    partial_counts = map_batches(
        labelled, _count_trigrams, "lang string, bucket int, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ) or [UNDETERMINED]
    if len(languages) > MAX_LANGUAGES:
        raise DataError(f"the documents have more than {MAX_LANGUAGES} languages")

    arrow_counts = counts.toArrow()
    count_matrix = np.zeros((len(languages), 1 << _BUCKET_BITS))
    count_matrix[
        pc.index_in(arrow_counts["lang"], pa.array(languages)).to_numpy(),
        arrow_counts["bucket"].to_numpy(),
    ] = arrow_counts["count"]
    # Use one probability floor for all languages so unseen trigrams do not favour the one with the least training data.
    log_probabilities = np.log(
        count_matrix / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
        + 0.01 / count_matrix.shape[1]
    )
    log_probabilities[:, 0] = 0
    return LanguageModel(tuple(languages), log_probabilities.astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, *, smoothing: float = 5.0
) -> DataFrame:
    """Predict ``lang`` and its ``confidence`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text_lang``, ``declared_lang`` and ``host`` report the evidence. Priors are hierarchical and leave-one-out, so
    no page contributes to its own prior: the host's other pages are smoothed towards the domain's other hosts, then
    the suffix, then the whole table. Each parent prior has the weight of ``smoothing`` pages at the level below.

    Evidence that is missing, null or names a language unknown to the model is ignored, so a page with no text has a
    null ``text_lang`` and is classified on the remaining evidence. Pages without a URL share the host "". Ties are
    broken alphabetically. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    apply_defaults(pages.sparkSession)
    languages = lit(list(model.languages))
    scorer_factory = partial(_make_text_scorer, model)
    schema = "text_evidence array<double>, has_text boolean"
    scored = materialize(
        map_texts(
            _parse_pages(pages),
            scorer_factory,
            schema,
            keep=["page_id", "host", "declared_lang"],
        )
    )
    scored = scored.withColumn(
        "votes", transform("text_evidence", lambda p: p * col("has_text").cast("int"))
    )
    scored = scored.withColumn(
        "declared", coalesce(array_position(languages, col("declared_lang")), lit(0))
    )

    global_prior, declaration_likelihoods = _compute_corpus_statistics(
        scored, len(model.languages), smoothing
    )
    host_priors = materialize(
        _compute_host_priors(scored, model.languages, global_prior, smoothing)
    )
    prior = _leave_one_out_prior("host_votes", "votes", col("domain_prior"), smoothing)
    declaration_evidence = _matrix_literal(declaration_likelihoods)[
        col("declared").cast("int")
    ]
    posterior_scores = _elementwise_product(
        _elementwise_product(prior, declaration_evidence), col("text_evidence")
    )
    posteriors = scored.join(host_priors, "host").withColumn("odds", posterior_scores)

    def get_top_language(scores_col: str) -> Column:
        return element_at(
            languages, array_position(scores_col, array_max(scores_col)).cast("int")
        )

    return posteriors.select(
        "page_id",
        get_top_language("odds").alias("lang"),
        (array_max("odds") / _array_sum(col("odds"))).alias("confidence"),
        when(col("has_text"), get_top_language("text_evidence")).alias("text_lang"),
        "declared_lang",
        "host",
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    html, url = (
        coalesce(col(name).cast("string"), lit("")) for name in ("html", "url")
    )
    declared_lang = coalesce(
        *(
            nullif(regexp_extract(html, pattern, 1), lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    return pages.select(
        "page_id",
        regexp_extract(F.lower(url), _HOST_PATTERN, 1).alias("host"),
        F.lower(declared_lang).alias("declared_lang"),
        regexp_replace(html, _NON_CONTENT_PATTERN, " ").alias("text"),
    )


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Hash the trigram centred on each byte to a bucket. Non-letter bytes map to bucket 0, which is ignored."""
    text_bytes = utf8_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )
    lower = text_bytes.values | 0x20
    is_letter = (text_bytes.values >= 0x80) | (
        (lower >= ord("a")) & (lower <= ord("z"))
    )
    letters = np.zeros(len(lower) + 2, np.uint32)
    letters[1:-1] = (
        np.where(text_bytes.values >= 0x80, text_bytes.values, lower) * is_letter
    )
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    return text_bytes.holding(
        (trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)) * is_letter
    )


def _count_trigrams(batches: Batches) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in split_batches(batches):
        for language in batch["lang"].unique():
            buckets = _hash_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ).values
            counts[language.as_py()] += np.bincount(
                buckets, minlength=1 << _BUCKET_BITS
            )
    for language, bucket_counts in counts.items():
        used_buckets = np.flatnonzero(bucket_counts[1:]) + 1
        yield [
            pa.repeat(language, len(used_buckets)),
            used_buckets,
            bucket_counts[used_buckets],
        ]


def _make_text_scorer(model: LanguageModel) -> Callable[[pa.RecordBatch], Columns]:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        buckets = _hash_trigrams(batch["text"])
        log_prob_sums = [
            buckets.holding(log_probs[buckets.values]).reduce(np.add)
            for log_probs in model.log_probabilities
        ]
        # Each letter appears in three trigrams, so divide by 3 to avoid overcounting.
        log_likelihoods = np.column_stack(log_prob_sums).astype(np.float64) / 3
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        probabilities = pa.FixedSizeListArray.from_arrays(
            (likelihoods / likelihoods.sum(axis=1, keepdims=True)).ravel(),
            len(log_prob_sums),
        )
        return [probabilities, buckets.reduce(np.maximum) > 0]

    return score_batch


def _compute_corpus_statistics(
    scored: DataFrame, num_languages: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global language prior and P(declared | language), with a first row of ones for no declaration."""
    votes = np.zeros((num_languages + 1, num_languages))
    for declared, vote_sums in (
        scored.groupBy("declared").agg(_vector_sum("votes", num_languages)).collect()
    ):
        votes[declared] = vote_sums
    declared = votes[1:] + smoothing * (
        _DECLARATION_TRUST * np.eye(num_languages)
        + (1 - _DECLARATION_TRUST) / num_languages
    )
    language_counts = votes.sum(axis=0) + smoothing / num_languages
    return language_counts / language_counts.sum(), np.vstack(
        [np.ones(num_languages), declared / declared.sum(axis=0)]
    )


def _compute_host_priors(
    scored: DataFrame,
    languages: tuple[str, ...],
    global_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return each ``host``, its summed ``host_votes``, and the ``domain_prior`` estimated from the other hosts."""
    num_languages = len(languages)
    hosts = scored.groupBy("host").agg(
        _vector_sum("votes", num_languages).alias("host_votes")
    )
    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    hosts = materialize(
        hosts.withColumns(
            {"domain": domain, "suffix": substring_index("host", ".", -1)}
        )
    )
    domains, suffixes = (
        materialize(
            hosts.groupBy(level).agg(
                _vector_sum("host_votes", num_languages).alias(f"{level}_votes")
            )
        )
        for level in ("domain", "suffix")
    )

    lang_index_by_tld = {
        tld: index
        for index, lang_code in enumerate(languages)
        for tld in TLDS_BY_LANGUAGE.get(lang_code, "").split()
    }
    base_priors = [
        global_prior,
        *(
            _SUFFIX_TRUST * np.eye(num_languages)[list(lang_index_by_tld.values())]
            + (1 - _SUFFIX_TRUST) * global_prior
        ),
    ]
    tld_index = array_position(
        lit(list(lang_index_by_tld)).cast("array<string>"), col("suffix")
    ).cast("int")
    suffix_prior = _leave_one_out_prior(
        "suffix_votes",
        "domain_votes",
        _matrix_literal(np.array(base_priors))[tld_index],
        smoothing,
    )
    domain_prior = _leave_one_out_prior(
        "domain_votes", "host_votes", suffix_prior, smoothing
    ).alias("domain_prior")
    # Materialize between the joins so that each can split its own skewed keys.
    return (
        materialize(hosts.join(domains, "domain"))
        .join(suffixes, "suffix")
        .select("host", "host_votes", domain_prior)
    )


def _leave_one_out_prior(
    group_votes_col: str, member_votes_col: str, parent_prior: Column, smoothing: float
) -> Column:
    """Return the Dirichlet posterior mean of the group's votes minus the member's, smoothed to ``parent_prior``."""
    other_votes = zip_with(
        group_votes_col,
        member_votes_col,
        lambda total, member: greatest(total - member, lit(0.0)),
    )
    smoothed_counts = zip_with(
        other_votes, parent_prior, lambda count, prior: count + smoothing * prior
    )
    return _elementwise_product(
        smoothed_counts,
        array_repeat(
            1 / (_array_sum(other_votes) + smoothing), F.size(group_votes_col)
        ),
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x * y)


def _array_sum(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)


def _vector_sum(vector_col: str, size: int) -> Column:
    return array(*(F.sum(col(vector_col)[index]) for index in range(size)))


def _matrix_literal(values: np.ndarray) -> Column:
    return from_json(lit(str(values.tolist())), "array<array<double>>")
