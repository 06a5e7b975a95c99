"""Deduplicate long substrings across documents using a compacted word-level De Bruijn graph.

Each window of k words is an edge from its first k-1 words to its last k-1, so a document is a walk in the graph.

1. Use minimizers to prune spans whose edges cannot occur in another document. This has no false negatives.
2. Count the remaining edges. Those that occur in at least two documents form the repeated subgraph.
3. Join each edge with its successor to find branch points. The paths between them are unitigs, which every walk
   traverses in full, so only their first and last edges need to be joined back to the documents.
4. Compute a digest of the source words for each visit to a unitig. A visit is removed only if an earlier document
   has the same digest, so edge hash collisions cannot cause incorrect removals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, inline, struct

from metricboard.errors import SettingError
from metricboard.llm.bloom import bloom_filter_join
from metricboard.llm.corpus import select_keyed_texts, materialize
from metricboard.llm.ragged import Ragged
from metricboard.llm.tasks import Columns, map_texts
from metricboard.llm.words import (
    as_list,
    reduce_windows,
    hash_words,
    split_words,
    utf8_bytes,
)

_SKETCH_SCHEMA = "n_words int, digest binary, runs array<struct<minimizer: long, start: int, end: int>>"
_WALK_SCHEMA = "walk array<struct<position: int, edge: long, successor: long>>"
_VISITS_SCHEMA = "visits array<struct<start: int, end: int, digest: binary>>"
_RESULT_SCHEMA = "n_words long, n_removed long, text string, removed array<struct<start: int, end: int>>"


def dedup_substrings(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the deduplicated ``text`` and ``removed`` word spans per row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of ``window``
    consecutive words that also occur in a document with a smaller id. Windows are matched against the original input.
    The remaining words are joined by single spaces. Spans are zero-based word offsets with an exclusive ``end``.

    Nothing is removed from null, empty or short texts. Repeats within one text or between rows with the same id
    do not count as duplicates. Null ids sort last. Other columns are ignored.
    """
    if window < 1:
        raise SettingError(f"a window needs at least one word, not {window}")
    texts = select_keyed_texts(docs)
    sketches = materialize(
        _map(
            texts, partial(_compute_minimizer_sketch, window), _SKETCH_SCHEMA, "doc"
        ).where(col("n_words") >= window)
    )

    # An exact duplicate has the same walk as its original, so exclude it from the graph and treat it as one visit.
    exact_duplicates = materialize(
        _find_duplicate_visits(
            sketches.selectExpr("doc", "0 AS start", "n_words AS end", "digest")
        )
    )
    candidate_spans = _find_candidate_spans(
        sketches.select("doc", "runs").join(exact_duplicates, "doc", "anti")
    )
    walks = materialize(
        _map(
            bloom_filter_join(texts, candidate_spans, "doc"),
            partial(_extract_edges, window),
            _WALK_SCHEMA,
            "doc",
            "text",
        )
    )

    doc_edges = walks.select("doc", inline("walk"))
    candidate_docs = walks.select("doc", "text").join(
        _find_unitig_crossings(
            doc_edges, _find_unitig_ends(_find_repeated_edges(doc_edges))
        ),
        "doc",
    )
    visits = materialize(
        _map(
            candidate_docs, partial(_extract_visits, window), _VISITS_SCHEMA, "doc"
        ).select("doc", inline("visits"))
    )

    spans = _collect_spans_by_document(
        _find_duplicate_visits(visits).union(exact_duplicates)
    )
    return _map(
        texts.join(spans, "doc", "left").drop("doc"),
        _remove_spans,
        _RESULT_SCHEMA,
        "doc_id",
    )


def _find_candidate_spans(sketches: DataFrame) -> DataFrame:
    """Return each ``doc`` with the ``spans`` of windows whose minimizer also occurs in another document.

    Identical windows have the same minimizer, so no duplicate is missed.
    """
    runs = materialize(sketches).select("doc", inline("runs"))
    shared = (
        runs.groupBy("minimizer")
        .agg((F.min("doc.order") < F.max("doc.order")).alias("shared"))
        .where("shared")
    )
    return _collect_spans_by_document(
        bloom_filter_join(
            runs, materialize(shared.select("minimizer")), "minimizer", "semi"
        )
    )


def _find_repeated_edges(doc_edges: DataFrame) -> DataFrame:
    """Return each ``edge`` found in multiple documents, its number of ``walks`` and their common ``successor``.

    Where walks diverge or end, the successor is the edge's bitwise complement. This sentinel matches no edge and
    avoids a hot join key.
    """
    edges = doc_edges.groupBy("edge").agg(
        expr("count(*) AS walks"),
        expr("IF(min(successor) = max(successor), min(successor), ~edge) AS successor"),
        expr("min(doc.order) < max(doc.order) AS repeated"),
    )
    return materialize(edges.where("repeated").drop("repeated"))


def _find_unitig_ends(edges: DataFrame) -> DataFrame:
    """Return the first and last ``edge`` of every unitig, labelled by ``side``.

    Two edges are merged if every walk through the first continues to the second and the second has no other walks.
    """
    left = edges.alias("one")
    right = edges.alias("other")
    first_edges = left.join(
        right, expr("one.edge = other.successor AND one.walks = other.walks"), "anti"
    )
    last_edges = left.join(
        right, expr("one.successor = other.edge AND one.walks = other.walks"), "anti"
    )
    return materialize(
        first_edges.selectExpr("edge", "'first' AS side").union(
            last_edges.selectExpr("edge", "'last' AS side")
        )
    )


def _find_unitig_crossings(doc_edges: DataFrame, unitig_ends: DataFrame) -> DataFrame:
    """Return each ``doc`` with the sorted positions of the ``first`` and ``last`` edges of the unitigs it visits."""
    agg_exprs = (
        f"sort_array(collect_set(IF(side = '{side}', position, NULL))) AS {side}"
        for side in ("first", "last")
    )
    return materialize(
        bloom_filter_join(doc_edges, unitig_ends, "edge")
        .groupBy("doc")
        .agg(*map(expr, agg_exprs))
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return materialize(
        spans.groupBy("doc").agg(collect_set(struct("start", "end")).alias("spans"))
    )


def _find_duplicate_visits(visits: DataFrame) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` of visits whose ``digest`` also occurs in a document with a smaller id."""
    order_bounds = visits.groupBy("digest").agg(
        F.min("doc.order").alias("origin"), F.max("doc.order").alias("latest")
    )
    repeated_visits = visits.join(
        materialize(order_bounds.where("origin < latest")), "digest"
    )
    return repeated_visits.where("doc.order > origin").select("doc", "start", "end")


def _map(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *keep: str,
) -> DataFrame:
    return map_texts(df, lambda: transform, schema, keep=keep)


def _compute_minimizer_sketch(window: int, batch: pa.RecordBatch) -> Columns:
    """Return each text's word count, digest and runs of consecutive windows that share a minimizer.

    A window's minimizer is the smallest hash among its half-length subwindows.
    """
    word_hashes = hash_words(split_words(batch["text"]))
    half_window = (window + 1) // 2
    minimizers = reduce_windows(
        reduce_windows(word_hashes, half_window), window - half_window + 1, np.minimum
    )
    positions = minimizers.positions()
    is_run_start = (positions == 0) | (
        minimizers.values != np.roll(minimizers.values, 1)
    )
    runs = minimizers.where(is_run_start)
    run_offsets = np.flatnonzero(is_run_start)
    starts = positions[run_offsets]
    run_lengths = np.diff(run_offsets, append=len(positions))
    digests = pa.array(
        map(_digest, as_list(batch["text"].cast(pa.large_binary()))), pa.binary()
    )
    run_structs = runs.to_structs(
        minimizer=runs.values.view(np.int64), start=starts, end=starts + run_lengths
    )
    return [word_hashes.lengths(), digests, run_structs]


def _extract_edges(window: int, batch: pa.RecordBatch) -> Columns:
    """Return the edges within each text's window ``spans``, with their positions and successors.

    The last edge of a text uses its own bitwise complement as the successor.
    """
    edges = reduce_windows(hash_words(split_words(batch["text"])), window)
    hashes = edges.values.view(np.int64)
    positions = edges.positions()
    successors = np.where(np.roll(positions, -1) > 0, np.roll(hashes, -1), ~hashes)
    in_span = _span_coverage_mask(edges, batch["spans"])
    candidate_edges = edges.where(in_span)
    return [
        candidate_edges.to_structs(
            position=positions[in_span],
            edge=hashes[in_span],
            successor=successors[in_span],
        )
    ]


def _extract_visits(window: int, batch: pa.RecordBatch) -> Columns:
    """Return the word span and digest of each unitig visit.

    A walk exits one unitig before entering the next, so the ``first`` and ``last`` positions pair up in order.
    """
    words = split_words(batch["text"])
    starts = Ragged.of_arrow(batch["first"])
    ends = Ragged.of_arrow(batch["last"]).values + window
    word_bytes = utf8_bytes(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    content = memoryview(word_bytes.values)
    row_offsets = words.bounds[starts.owners()]
    byte_ranges = zip(
        word_bytes.bounds[row_offsets + starts.values].tolist(),
        word_bytes.bounds[row_offsets + ends].tolist(),
    )
    digests = pa.array(
        [_digest(content[start:end]) for start, end in byte_ranges], pa.binary()
    )
    return [starts.to_structs(start=starts.values, end=ends, digest=digests)]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    is_removed = _span_coverage_mask(words, batch["spans"])
    positions = words.positions()
    remaining_words = words.where(~is_removed)
    starts = words.holding(positions).where(
        is_removed & ((positions == 0) | ~np.roll(is_removed, 1))
    )
    ends = (
        positions[
            is_removed & ((np.roll(positions, -1) == 0) | ~np.roll(is_removed, -1))
        ]
        + 1
    )
    text = pc.binary_join(
        remaining_words.to_arrow(), pa.scalar(" ", remaining_words.values.type)
    )
    return [
        words.lengths(),
        words.lengths() - remaining_words.lengths(),
        text,
        starts.to_structs(start=starts.values, end=ends),
    ]


def _span_coverage_mask(rows: Ragged, spans: pa.Array) -> np.ndarray:
    """Return a boolean mask of the values covered by any of their row's spans."""
    row_offsets = np.repeat(rows.bounds[:-1], spans.value_lengths().fill_null(0))
    size = len(rows.values)
    start_counts, end_counts = (
        np.bincount(row_offsets + endpoints.to_numpy(), minlength=size + 1)
        for endpoints in spans.flatten().flatten()
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _digest(content: bytes | memoryview) -> bytes:
    return sha256(content).digest()[:16]
