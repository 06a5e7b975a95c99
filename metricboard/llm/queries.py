"""A (spark, data_dir) query function for each corpus operator, with equivalent SQL where it can be expressed.

``data_dir`` contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). The TOKENIZER_DIR environment variable points to the directory of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, element_at, sha2, size

from metricboard.errors import SettingError
from metricboard.llm.decontamination import find_contamination
from metricboard.llm.fingerprints import fingerprint
from metricboard.llm.language import identify_languages, train_language_model
from metricboard.llm.line_dedup import dedup_lines
from metricboard.llm.near_dedup import cluster_near_duplicates
from metricboard.llm.pieces import encode_pieces
from metricboard.llm.substring_dedup import dedup_substrings
from metricboard.llm.token_counts import count_tokens
from metricboard.llm.token_files import read_token_files, write_token_files
from metricboard.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from metricboard.session import apply_defaults, get_checkpoint_dir
from metricboard.sources.files import Directory

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in TOKENIZER_DIR."""
    if not os.environ.get("TOKENIZER_DIR"):
        raise SettingError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents, and return line counts and a hash of the remaining text."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents"), min_documents=10, min_chars=1
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
keys AS (SELECT key, key != '' AND count(DISTINCT doc_id) >= 10 AS common FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT common), '')) AS kept_sha256
FROM keyed JOIN keys USING (key)
GROUP BY doc_id
"""


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 512-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, holding out a quarter for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle root (the same for identical texts) and its section and paragraph counts."""
    return fingerprint(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        col("tree.root").alias("fingerprint"),
        size("tree.sections").alias("n_sections"),
        size("tree.paragraphs").alias("n_paragraphs"),
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files, read them back, and return each document's offset, token count and checksum."""
    path = Directory(spark, get_checkpoint_dir(spark)).session_subfolder("tokens-")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language, using a text model trained on all documents."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = dedup_substrings(read_table(spark, data_dir, "documents"), window=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS position FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT doc_id, word, position, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=5, threshold=0.8
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's piece ids and decoded text, and the number of source bytes spanned."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(PIECE_TOKENIZER),
        decode=True,
    )
    spanned_bytes = element_at("offsets", -1) - element_at("offsets", 1)
    return (
        with_piece_digests(encoded)
        .withColumn("spanned_bytes", spanned_bytes.cast("long"))
        .drop("ids", "offsets")
    )


def with_piece_digests(encoded: DataFrame) -> DataFrame:
    """Return encoded documents with token counts and SHA-256 digests of ``ids`` and ``decoded``, to compare runs."""
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        "offsets",
    )
