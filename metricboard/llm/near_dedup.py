"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags (multisets) of word shingles.

1. Compute a BagMinHash signature per document and hash its bands into LSH buckets. Identical bags are deduplicated.
2. Compare each bucket member with the bucket's centre only, using exact similarity. A group of n near duplicates
   thus costs about n comparisons instead of n². Connected components of the verified pairs form the clusters.
3. Bucket members still in different clusters may match each other without matching the centre. An exact prefix
   filter finds those pairs, so bucket sizes are not capped and no edge that could merge two clusters is lost.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    row_number,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from metricboard.errors import SettingError
from metricboard.llm.bag_minhash import compute_bag_signatures
from metricboard.llm.bloom import bloom_filter_join
from metricboard.llm.corpus import select_keyed_rows, select_keyed_texts, materialize
from metricboard.llm.ragged import Ragged
from metricboard.llm.tasks import Columns, map_texts
from metricboard.llm.words import (
    GOLDEN_GAMMA,
    reduce_windows,
    hash_pair,
    hash_words,
    split_words,
)
from metricboard.operators.graph import connected_components

# Floating-point tolerance, so rounding does not exclude a pair that is exactly at the threshold.
_EPSILON = 1e-6


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` for every row.

    Two documents match if their bags of ``shingle_words`` consecutive lowercase words have a weighted Jaccard
    similarity of at least ``threshold``. Clusters are the connected components of the matches. The lowest id in a
    cluster is its canonical document and its ``class_id``. Every match is verified. With the default bands, the
    false negative rate is three in a million at a similarity of 0.8, and negligible at 0.9.

    A text shorter than ``shingle_words`` is a single shingle, so it matches only the same word sequence. Null, empty
    and blank texts form one cluster. Duplicate rows get the same result, and null ids sort last. Other columns are
    ignored.
    """
    clusters = _assign_clusters(docs, shingle_words, threshold, bands, band_size)
    cluster_id = when(col("root.order") == col("doc.order"), col("doc_id")).otherwise(
        col("root.order")
    )
    return clusters.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (col("root") != col("doc")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Keep one row, with all columns, for each cluster's canonical document. See ``cluster_near_duplicates``."""
    canonical = (
        _assign_clusters(docs, shingle_words, threshold, bands, band_size)
        .where("doc = root")
        .select("doc")
        .distinct()
    )
    return (
        select_keyed_rows(docs)
        .join(materialize(canonical), "doc", "semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted shingle hashes, including duplicates. Every text has at least one shingle."""
    word_hashes = hash_words(split_words(pc.utf8_lower(texts)))
    pad_lengths = np.maximum(shingle_words - word_hashes.lengths(), 0)
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.bounds[1:], pad_lengths), 0
    )
    bags = reduce_windows(
        Ragged.of_lengths(padded, word_hashes.lengths() + pad_lengths), shingle_words
    )
    for bag in np.split(bags.values, bags.bounds[1:-1]):
        bag.sort()
    return bags


def _assign_clusters(
    docs: DataFrame, shingle_words: int, threshold: float, bands: int, band_size: int
) -> DataFrame:
    """Return ``doc_id``, ``doc`` and ``root`` (the minimum ``doc`` in the cluster) for every row."""
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_size) < 1:
        raise SettingError(
            "the threshold must be above 0 and at most 1, and shingles and bands cannot be empty"
        )
    texts = select_keyed_texts(docs)
    sketch_fn = partial(_compute_minhash_sketch, shingle_words, bands, band_size)
    sketches = materialize(
        map_texts(
            texts,
            lambda: sketch_fn,
            "bag binary, buckets array<long>",
            keep=["doc_id", "doc"],
        )
    )
    unique_bags = materialize(
        sketches.groupBy("bag").agg(
            F.min("doc").alias("doc"), first("buckets").alias("buckets")
        )
    )
    members = _find_shared_buckets(
        unique_bags.select("doc", explode("buckets").alias("bucket"))
    )

    candidates = bloom_filter_join(
        texts.drop("doc_id"),
        materialize(members.select("doc").distinct()),
        "doc",
        "semi",
    )
    shingle_fn = partial(_bags_to_sets, shingle_words)
    bags = materialize(
        map_texts(
            candidates.dropDuplicates(["doc"]),
            lambda: shingle_fn,
            "shingles array<long>",
            keep=["doc"],
        )
    )

    non_centres = members.where("doc != centre")
    components = connected_components(
        _verify_candidate_pairs(
            non_centres.select("doc", col("centre").alias("other")), bags, threshold
        )
    )
    unresolved = materialize(
        _find_unresolved_docs(
            _with_root(non_centres.select("bucket", "doc"), components)
        ).join(bags, "doc")
    )
    cross_cluster_edges = _verify_candidate_pairs(
        _prefix_filter_candidates(unresolved, threshold),
        unresolved.drop("root"),
        threshold,
    )
    if not cross_cluster_edges.isEmpty():
        components = connected_components(components.union(cross_cluster_edges))
    roots = _with_root(unique_bags.select("bag", "doc"), components).drop("doc")
    return sketches.select("doc_id", "doc", "bag").join(roots, "bag")


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc`` and ``centre`` for buckets with more than one document.

    The centre is the member with the largest total bucket size, as it is likely to match the most documents.
    """
    bucket_sizes = materialize(members.groupBy("bucket").count().where("count > 1"))
    shared = bloom_filter_join(members, bucket_sizes, "bucket")
    shared = materialize(
        shared.select(
            "bucket",
            "doc",
            F.sum("count").over(Window.partitionBy("doc")).alias("company"),
        )
    )
    centres = shared.groupBy("bucket").agg(
        F.max(struct("company", "doc"))["doc"].alias("centre")
    )
    return materialize(shared.join(materialize(centres), "bucket").drop("company"))


def _verify_candidate_pairs(
    pairs: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return the (``doc``, ``other``) pairs whose exact weighted Jaccard similarity is at least ``threshold``."""
    pairs = (
        pairs.distinct()
        .join(bags, "doc")
        .join(bags.selectExpr("doc AS other", "shingles AS others"), "other")
    )
    overlap = size(array_intersect("shingles", "others"))
    min_overlap = threshold / (1 + threshold) * (size("shingles") + size("others"))
    return materialize(
        pairs.where(overlap + _EPSILON >= min_overlap).select("doc", "other")
    )


def _with_root(df: DataFrame, components: DataFrame) -> DataFrame:
    return materialize(
        df.join(components.toDF("doc", "root"), "doc", "left").withColumn(
            "root", coalesce("root", "doc")
        )
    )


def _find_unresolved_docs(members: DataFrame) -> DataFrame:
    """Return ``doc`` and ``root`` for members of buckets that span more than one cluster."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .where("mixed")
    )
    return (
        members.join(materialize(mixed_buckets), "bucket", "semi")
        .select("doc", "root")
        .distinct()
    )


def _prefix_filter_candidates(bags: DataFrame, threshold: float) -> DataFrame:
    """Return all cross-cluster (``doc``, ``other``) pairs whose similarity could reach ``threshold``.

    Uses the prefix and positional filters of Xiao et al. (2008). With each bag sorted rarest shingle first, a pair's
    overlap is at most the number of shingles from the first common one onward. This gives a maximum size for the
    other bag at each shingle, stored as ``reach``. Passages shared by many documents sort last, so they generate
    no candidates.
    """
    shingles = bags.select(
        "doc",
        "root",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared = shingles.join(
        materialize(shingles.groupBy("shingle").count().where("count > 1")), "shingle"
    )
    suffix_length = row_number().over(
        Window.partitionBy("doc").orderBy(desc("count"), "shingle")
    )
    prefixes = shared.withColumn(
        "reach", suffix_length * (1 + threshold) / threshold - col("size") + _EPSILON
    )
    prefixes = materialize(
        prefixes.where(col("reach") >= threshold * col("size")).drop("count")
    )

    # The smaller bag of a pair must have reach >= size. Prune by cluster before joining to individual members.
    smaller_side = prefixes.where("reach >= size").toDF(
        *(f"other_{name}" for name in prefixes.columns)
    )
    clusters = smaller_side.groupBy(
        expr("other_shingle AS class_shingle"), expr("other_root AS class_root")
    )
    clusters = materialize(
        clusters.agg(
            F.min("other_size").alias("class_size"),
            F.max("other_reach").alias("class_reach"),
        )
    )
    probes = prefixes.join(
        clusters, _fits("class") & (col("root") != col("class_root"))
    )
    pairs = probes.join(
        smaller_side, _fits("other") & (col("class_root") == col("other_root"))
    )
    return pairs.select("doc", col("other_doc").alias("other"))


def _fits(side: str) -> Column:
    return expr(
        f"shingle = {side}_shingle AND {side}_size <= least(size, reach) AND size <= {side}_reach"
    )


def _compute_minhash_sketch(
    shingle_words: int, bands: int, band_size: int, batch: pa.RecordBatch
) -> Columns:
    """Return a digest of each text's shingle bag and an LSH bucket hash for each band of its signature."""
    bags = build_shingle_bags(batch["text"], shingle_words)
    is_first = _first_occurrence_mask(bags)
    counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
    signature_bands = compute_bag_signatures(
        bags.where(is_first), counts, bands * band_size
    ).reshape(-1, band_size)
    buckets = np.tile(np.arange(bands, dtype=np.uint64), len(bags))
    for column in signature_bands.T:
        buckets = hash_pair(buckets, column)
    digests = pa.array(
        map(xxh3_128_digest, np.split(bags.values, bags.bounds[1:-1])), pa.binary()
    )
    return [digests, pa.FixedSizeListArray.from_arrays(buckets.view(np.int64), bands)]


def _bags_to_sets(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    """Convert bags to sets by salting each shingle hash with its occurrence index. Overlap sizes are preserved."""
    bags = build_shingle_bags(batch["text"], shingle_words)
    occurrence_indices = Ragged(
        bags.values,
        np.append(np.flatnonzero(_first_occurrence_mask(bags)), len(bags.values)),
    ).positions()
    return [
        bags.holding(
            (bags.values + occurrence_indices.view(np.uint64) * GOLDEN_GAMMA).view(
                np.int64
            )
        ).to_arrow()
    ]


def _first_occurrence_mask(bags: Ragged) -> np.ndarray:
    is_first = bags.values != np.roll(bags.values, 1)
    is_first[bags.bounds[:-1]] = True
    return is_first
