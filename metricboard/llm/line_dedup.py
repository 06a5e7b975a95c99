"""Remove boilerplate lines shared by many documents. Uses only built-in Spark functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from metricboard.llm.corpus import select_keyed_rows, select_keyed_texts, materialize


def dedup_lines(
    docs: DataFrame, *, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove common lines and return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and remaining ``text``.

    Texts are split on line feeds. Each line is normalised to a key by trimming ASCII whitespace and lowercasing
    A-Z. If a key has at least ``min_chars`` code points and appears in at least ``min_documents`` documents, every
    occurrence is removed from every document. The remaining lines keep their order.

    Null or empty text counts as one empty line, and a text with all lines removed becomes empty. Duplicate rows and
    repeats within a text do not increase document frequency. Null ids are preserved and other columns are ignored.
    """
    texts = select_keyed_texts(docs)
    annotated = texts.join(
        _find_common_line_positions(texts, min_documents, min_chars), "doc", "left"
    )
    return annotated.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        _join_remaining_lines(col("text")).alias("text"),
    )


def drop_common_lines(
    docs: DataFrame, *, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Remove the same lines from ``text`` as ``dedup_lines``, preserving all rows and columns of ``docs``.

    ``n_chars``, if present, is recomputed when the text changes. Other rows, including null texts, are unchanged.
    """
    annotated = select_keyed_rows(docs).join(
        _find_common_line_positions(select_keyed_texts(docs), min_documents, min_chars),
        "doc",
        "left",
    )
    annotated = annotated.withColumn(
        "lines", split(col("row.text").cast("string"), "\n")
    )
    row = col("row").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(isnull("dropped"), col("row.n_chars")).otherwise(length)
        )
    return (
        annotated.withColumn("kept", _join_remaining_lines(col("row.text")))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_common_line_positions(
    texts: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return the ``dropped`` line positions per ``doc``. Shuffles 128-bit hashes instead of the line text."""
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(whitespace))).where(
        F.length("line") >= min_chars
    )
    line_hash = unhex(substring(sha2(_ascii_lower(col("line")), 256), 1, 32))
    hashed_lines = materialize(lines.select("doc", "position", line_hash.alias("key")))
    # A distinct count first partitions by key and document, so a line found in every document does not cause skew.
    doc_frequencies = hashed_lines.groupBy("key").agg(
        count_distinct("doc").alias("documents")
    )
    common_keys = materialize(
        doc_frequencies.where(col("documents") >= min_documents).select("key")
    )
    return materialize(
        hashed_lines.join(common_keys, "key", "semi")
        .groupBy("doc")
        .agg(collect_set("position").alias("dropped"))
    )


def _ascii_lower(text: Column) -> Column:
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _join_remaining_lines(text: Column) -> Column:
    """Concatenate the ``lines`` whose positions are not in ``dropped``, preserving order, in linear time."""
    lines = col("lines")
    positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    cleaned_text = array_join(
        transform(positions, lambda position: lines[position]), "\n"
    )
    return when(isnull("dropped"), text).otherwise(cleaned_text)
