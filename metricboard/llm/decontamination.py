"""Detect benchmark contamination in a corpus, including items whose numbers, names and units have been changed.

1. Scan the texts once, keeping the template windows that pass a Bloom filter built from the benchmark items.
2. Group windows close enough to match the same item into passages. Passages are deduplicated, so boilerplate,
   a widely copied item or a repetitive text adds no more to the join than a single occurrence.
3. Join passage windows to item windows, align them, and check that slot substitutions are consistent.
4. Join each passage's best match back to the documents that contain it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from metricboard.errors import SettingError
from metricboard.llm.bloom import BloomFilter
from metricboard.llm.corpus import select_keyed_rows, select_keyed_texts, materialize
from metricboard.llm.ragged import Ragged
from metricboard.llm.tasks import Columns, map_texts
from metricboard.llm.templates import KIND_MASK, NAME, TemplateParser, TemplateWindows

_WINDOWS_TYPE = "array<struct<position: int, template: long, slots: array<long>>>"
_ITEM_SCHEMA = f"n_tokens int, windows {_WINDOWS_TYPE}"
_PASSAGES_SCHEMA = (
    f"passages array<struct<is_first: boolean, windows: {_WINDOWS_TYPE}>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its best-matching ``benchmark`` item.

    Both inputs are parsed into templates, and windows of ``window`` tokens are joined by hash. Windows that align
    with one item form a match. A match must cover ``min_tokens`` tokens, or all of a shorter item, and have
    consistent slots: a value repeated in the item always maps to the same replacement, and distinct names stay
    distinct. A match always qualifies if its windows with unchanged slots meet the token threshold.

    Matches are ranked by most ``matched_tokens``, then unchanged slots, then highest ``item_id``;
    ``reparameterised`` indicates that a slot changed. Clean rows get null, 0 and false. Texts and items with fewer
    than ``window`` tokens, including nulls, never match. Duplicate rows and null ids are preserved, duplicate items
    count once, and other columns in both tables are ignored.
    """
    doc_keys, matches = _find_benchmark_matches(docs, benchmark, window, min_tokens)
    return doc_keys.join(matches, "doc", "left").select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        "best.item_id",
        coalesce("best.matched_tokens", lit(0)).alias("matched_tokens"),
        coalesce(~col("best.unchanged"), lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags, preserving all columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, window, min_tokens)
    return (
        select_keyed_rows(docs)
        .join(matches.select("doc"), "doc", "anti")
        .select("row.*")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: every row's ``doc_id`` and ``doc`` key, and the ``best`` match per matched ``doc``."""
    if window < 1:
        raise SettingError(f"a window needs at least one token, not {window}")
    item_windows = _build_item_windows(benchmark, window)
    reach = (item_windows.agg(F.max("item_position")).first()[0] or 0) + 1
    extractor_factory = partial(
        _make_passage_extractor,
        window,
        reach,
        BloomFilter(item_windows.select("template"), bits_each=256),
    )
    candidates = materialize(
        map_texts(
            select_keyed_texts(docs),
            extractor_factory,
            _PASSAGES_SCHEMA,
            keep=["doc_id", "doc"],
        )
    )

    passage_hash = struct(
        *(
            xxhash64(lit(half), "is_first", "windows").alias(half)
            for half in ("high", "low")
        )
    )
    passages = candidates.select("doc", inline("passages")).withColumn(
        "passage", passage_hash
    )
    hits = _align_windows(
        passages.drop("doc").dropDuplicates(["passage"]), item_windows, reach
    )
    best_matches = _best_match_per_key(
        "passage", _consistent_matches(hits, window, min_tokens)
    )
    return candidates.select("doc_id", "doc"), _best_match_per_key(
        "doc", passages.select("doc", "passage").join(best_matches, "passage")
    )


def _best_match_per_key(key: str, matches: DataFrame) -> DataFrame:
    return materialize(matches.groupBy(key).agg(F.max("best").alias("best")))


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build windows for each item's original and lowercased text, as names are undetectable in single-case copies."""
    variants = explode(
        array(col("text").cast("string"), lower(col("text").cast("string")))
    )
    items = select_keyed_texts(
        benchmark.select(
            col("item_id").alias("doc_id"), variants.alias("text")
        ).distinct()
    )
    parsed = map_texts(
        items, partial(_make_item_parser, window), _ITEM_SCHEMA, keep=["doc_id", "doc"]
    )
    windows = parsed.selectExpr(
        "doc_id AS item_id", "doc AS item", "n_tokens AS item_tokens", "inline(windows)"
    )
    return materialize(
        windows.withColumnsRenamed({"position": "item_position", "slots": "item_slots"})
    )


def _make_item_parser(window: int) -> Callable[[pa.RecordBatch], Columns]:
    parser = TemplateParser(window)

    def parse_batch(batch: pa.RecordBatch) -> Columns:
        windows = parser.windows(batch["text"])
        indices = windows.hashes.holding(np.arange(len(windows.hashes.values)))
        return [windows.tokens.lengths(), windows.to_arrow(indices, indices.bounds)]

    return parse_batch


def _make_passage_extractor(
    window: int, reach: int, wanted: BloomFilter
) -> Callable[[pa.RecordBatch], Columns]:
    parser = TemplateParser(window)

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        windows = parser.windows(batch["text"])
        return [
            _build_passages(
                windows, wanted.passing(windows.hashes.values.view(np.int64)), reach
            )
        ]

    return extract_passages


def _build_passages(
    windows: TemplateWindows, indices: np.ndarray, reach: int
) -> pa.Array:
    """Group each text's windows at ``indices`` into passages whose content is independent of their offset.

    No item has more than ``reach`` windows, so a gap of that size ends a run. Within a run, passages have stride
    ``reach`` and length ``2 * reach``, so each fully contains any alignment that starts in its first half.
    """
    is_boundary = np.ones(len(indices) + 1, bool)
    is_boundary[1:-1] = np.diff(indices) >= reach
    is_boundary[np.searchsorted(indices, windows.hashes.bounds)] = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = indices[boundaries[:-1]]
    run_ends = indices[boundaries[1:] - 1]

    steps = Ragged.ranges(
        np.zeros(len(run_starts), np.int64), (run_ends - run_starts) // reach + 1
    )
    starts = run_starts[steps.owners()] + steps.values * reach
    ends = np.minimum(starts + 2 * reach, run_ends[steps.owners()] + 1)
    low, high = np.searchsorted(indices, [starts, ends])
    passage_ranges = Ragged.ranges(low, high - low)
    passage_windows = windows.to_arrow(
        passage_ranges.holding(indices[passage_ranges.values]), starts
    )
    starts_by_text = Ragged(starts, np.searchsorted(starts, windows.hashes.bounds))
    return starts_by_text.to_structs(
        is_first=steps.values == 0, windows=passage_windows
    )


def _align_windows(
    passages: DataFrame, item_windows: DataFrame, reach: int
) -> DataFrame:
    """Join passage and item windows on template hash, adding the item's start offset in the passage as ``shift``.

    An alignment is assigned to the passage in whose first half it starts, or otherwise to the run's first passage.
    """
    hits = passages.select("passage", "is_first", inline("windows")).join(
        item_windows, "template"
    )
    shift = col("position") - col("item_position")
    return hits.where((shift < reach) & (col("is_first") | (shift >= 0))).withColumn(
        "shift", shift
    )


def _consistent_matches(hits: DataFrame, window: int, min_tokens: int) -> DataFrame:
    """Group hits by passage-item alignment and keep qualifying matches. The item's window count bounds each group."""

    def count_covered_tokens(starts_col: str) -> Column:
        spans = transform(
            starts_col, lambda start: sequence(start, start + (window - 1))
        )
        return size(array_distinct(flatten(spans)))

    def all_distinct(values: Column) -> Column:
        return size(values) == size(array_distinct(values))

    alignments = hits.groupBy("passage", "item", "item_id", "item_tokens", "shift").agg(
        collect_set("item_position").alias("starts"),
        collect_set(
            when(col("slots") == col("item_slots"), col("item_position"))
        ).alias("verbatim"),
        array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots")))).alias(
            "bindings"
        ),
    )
    name_bindings = F.filter(
        "bindings", lambda binding: binding["slots"].bitwiseAND(KIND_MASK) == NAME
    )
    is_consistent = all_distinct(col("bindings.item_slots")) & all_distinct(
        name_bindings["slots"]
    )
    matches = alignments.withColumn(
        "matched_tokens",
        when(is_consistent, count_covered_tokens("starts")).otherwise(
            count_covered_tokens("verbatim")
        ),
    )
    matches = matches.where(
        col("matched_tokens") >= least(lit(min_tokens), "item_tokens")
    )
    is_unchanged = col("matched_tokens") == count_covered_tokens("verbatim")
    return matches.select(
        "passage",
        struct("matched_tokens", is_unchanged.alias("unchanged"), "item_id").alias(
            "best"
        ),
    )
