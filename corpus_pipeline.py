"""Five-stage pipeline that converts raw documents into training tokens.

``sf_dir`` contains the tables ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves
its input columns. All stages support empty tables and rows with a null id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricboard.llm.corpus import materialize
from metricboard.llm.decontamination import drop_contaminated
from metricboard.llm.line_dedup import drop_common_lines
from metricboard.llm.near_dedup import drop_near_duplicates
from metricboard.llm.pieces import encode_pieces
from metricboard.llm.queries import (
    PIECE_TOKENIZER,
    read_table,
    tokenizer_path,
    toxicity_model,
    with_piece_digests,
)
from metricboard.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. Every row is kept, even if its text becomes empty."""
    return drop_common_lines(docs, min_documents=10, min_chars=1)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Duplicate rows form one cluster, as do blank texts."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and byte offsets, with digests of those and of the decoded text.

    A null or empty text is encoded as just the end-of-sequence id.
    """
    return with_piece_digests(
        encode_pieces(docs, tokenizer_path(PIECE_TOKENIZER), decode=True)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
