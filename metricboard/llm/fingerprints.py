"""Merkle tree fingerprints: equal roots mean equal texts, and differing subtrees locate the changes.

Leaves are newline-delimited paragraphs. Sections use content-defined chunking: a section ends at an empty paragraph
or at one whose hash starts with 0 or 1. Boundaries are independent of position, so inserting a paragraph affects
only its own section, even in a text without blank lines. Uses only built-in Spark functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    lead,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from metricboard.llm.corpus import select_keyed_texts, select_texts

_HASH_DIGITS = 64


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and its ``tree`` from ``build_merkle_tree``, without a shuffle.

    Null text is treated as empty. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id", build_merkle_tree(col("text")).alias("tree")
    )


def fingerprint_adjacent_docs(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``tree``, plus ``next_text`` and ``next_tree`` from the next row.

    Rows are ordered by id, nulls last, with ties broken by text hash; the last row wraps around to the first.
    Duplicate rows are therefore adjacent, and a single row is paired with itself. Null text is treated as empty.

    Texts are shuffled once, into id range partitions. Each partition also gets a copy of the next partition's
    first row, flagged as ``guest``.
    """
    texts = select_keyed_texts(docs)
    boundaries = _compute_range_boundaries(texts)
    num_partitions = max(len(boundaries), 1)
    lower_bounds = from_json(
        lit(json.dumps(boundaries)), "array<struct<order: long, text_hash: long>>"
    )
    assigned = texts.withColumn(
        "home", _binary_search_floor(lower_bounds, num_partitions, col("doc"))
    )
    partition_offsets = when(
        get(lower_bounds, "home") == col("doc"), lit([0, 1])
    ).otherwise(lit([0]))
    assigned = assigned.withColumn("guest", explode(partition_offsets))
    assigned = assigned.withColumn(
        "range", pmod(col("home") - col("guest"), lit(num_partitions))
    )
    window_spec = Window.partitionBy("range").orderBy(
        "guest", "doc.order", "doc.text_hash"
    )
    trees = assigned.repartitionById(num_partitions, "range").withColumn(
        "tree", build_merkle_tree(col("text"))
    )
    paired = trees.withColumns(
        {f"next_{name}": lead(name).over(window_spec) for name in ("text", "tree")}
    )
    return paired.where("guest = 0").select(
        "doc_id", "text", "tree", "next_text", "next_tree"
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of the ``root`` hash, ``sections`` (hash, first, size) and ``paragraphs`` (hash, chars).

    Hashes are hex SHA-256. Inputs are prefixed by level for domain separation, so a leaf cannot be mistaken for an
    internal node. ``first`` is zero-based.
    """

    def build_leaf(paragraph: Column) -> Column:
        return struct(
            _hash_node("P", paragraph).alias("hash"), length(paragraph).alias("chars")
        )

    def build_tree(paragraphs: Column) -> Column:
        return _eval_once(
            _build_sections(paragraphs),
            lambda sections: struct(
                _hash_node("R", sections["hash"]).alias("root"),
                sections.alias("sections"),
                paragraphs.alias("paragraphs"),
            ),
        )

    return _eval_once(
        transform(split(coalesce(text, lit("")), "\n"), build_leaf), build_tree
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice similarity of two trees' distinct paragraphs, weighted by character count.

    Only equal roots score 1: the root counts as one extra character, so reordered paragraphs score just below 1.
    """

    def encode_nodes(merkle_tree: Column) -> Column:
        leaves = transform(
            merkle_tree["paragraphs"],
            lambda leaf: concat(leaf["hash"], leaf["chars"].cast("string")),
        )
        return array_append(
            array_distinct(leaves), concat(merkle_tree["root"], lit("1"))
        )

    def count_chars(nodes: Column) -> Column:
        sizes = transform(
            nodes, lambda node: substr(node, lit(_HASH_DIGITS + 1)).cast("int")
        )
        return aggregate(sizes, lit(0.0), lambda total, size: total + size)

    similarity = (
        2
        * count_chars(array_intersect(encode_nodes(tree), encode_nodes(other)))
        / (count_chars(encode_nodes(tree)) + count_chars(encode_nodes(other)))
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return the zero-based positions of paragraphs in ``tree`` that are missing from ``other``.

    The trees are compared top-down, skipping shared sections on both sides.
    """

    def expand_changed_sections(left: Column, right: Column) -> Column:
        section_positions = _missing_hash_positions(
            left["sections"]["hash"], right["sections"]["hash"]
        )
        sections = transform(
            section_positions, lambda position: left["sections"][position]
        )
        return flatten(
            transform(
                sections,
                lambda section: sequence(
                    section["first"], section["first"] + section["size"] - 1
                ),
            )
        )

    def get_leaf_hashes(merkle_tree: Column, positions: Column) -> Column:
        return transform(
            positions, lambda position: merkle_tree["paragraphs"][position]["hash"]
        )

    def diff_trees(left: Column, right: Column) -> Column:
        def find_missing(candidates: Column) -> Column:
            indices = _missing_hash_positions(
                get_leaf_hashes(left, candidates),
                get_leaf_hashes(right, expand_changed_sections(right, left)),
            )
            return transform(indices, lambda index: candidates[index])

        empty_array = array().cast("array<int>")
        return when(left["root"] == right["root"], empty_array).otherwise(
            _eval_once(expand_changed_sections(left, right), find_missing)
        )

    return _eval_once(
        tree, lambda left: _eval_once(other, lambda right: diff_trees(left, right))
    )


def _build_sections(paragraphs: Column) -> Column:
    def get_section_end(leaf: Column, position: Column) -> Column:
        return when(
            (leaf["chars"] == 0)
            | (leaf["hash"] < "2")
            | (position + 1 == F.size(paragraphs)),
            position + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        leaf_hashes = _slice_array(paragraphs, start, end)["hash"]
        return struct(
            _hash_node("S", leaf_hashes).alias("hash"),
            start.alias("first"),
            (end - start).alias("size"),
        )

    return _runs(array_compact(transform(paragraphs, get_section_end)), build_section)


def _missing_hash_positions(hashes: Column, other_hashes: Column) -> Column:
    """Return the positions of ``hashes`` absent from ``other_hashes``. Sorting both together avoids a nested scan."""
    left = transform(
        hashes,
        lambda value, position: struct(value.alias("hash"), position.alias("position")),
    )
    right = transform(
        other_hashes,
        lambda value: struct(value.alias("hash"), lit(-1).alias("position")),
    )

    def find_missing(merged: Column) -> Column:
        def get_run_end(item: Column, index: Column) -> Column:
            return when(
                ~item["hash"].eqNullSafe(get(merged, index + 1)["hash"]), index + 1
            )

        ends = array_compact(transform(merged, get_run_end))
        runs = _runs(
            ends, lambda start, end: _slice_array(merged, start, end)["position"]
        )
        return sort_array(flatten(F.filter(runs, lambda run: run[0] >= 0)))

    return _eval_once(sort_array(concat(left, right)), find_missing)


def _runs(ends: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, end)`` to each consecutive run, given the exclusive end offsets in ``ends``."""
    return _eval_once(
        ends,
        lambda offsets: zip_with(
            F.slice(array_prepend(offsets, 0), 1, F.size(offsets)), offsets, func
        ),
    )


def _slice_array(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``. Inside a lambda, Spark's ``slice`` would copy the whole array on every call."""
    return transform(sequence(start, end - 1), lambda position: items[position])


def _hash_node(level: str, content: Column) -> Column:
    return sha2(concat_ws("", lit(level), content), 256)


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def _compute_range_boundaries(texts: DataFrame) -> list[dict[str, int]]:
    """Split the keys into balanced ranges, one per shuffle partition, and return their lower bounds, ascending."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (
        texts.select("doc")
        .repartitionByRange(num_partitions, "doc")
        .withColumn("range", spark_partition_id())
    )
    return [
        key.asDict()
        for key in sorted(
            row[1] for row in ranges.groupBy("range").agg(F.min("doc")).collect()
        )
    ]


def _binary_search_floor(sorted_items: Column, size: int, key: Column) -> Column:
    """Binary search ``size`` sorted items for the index of the last one less than or equal to ``key``."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_items, index + step) <= key, index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(size.bit_length()))]), lit(0), advance
    )
