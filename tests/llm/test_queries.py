"""Tests for the built-in corpus queries and the pipeline, using the sample tables."""

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from metricboard.llm import queries
from metricboard.llm.corpus import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, make_text
from tests.samples import make_arrow_table


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
    ],
    ids=["lines", "substrings"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = connection.sql(statement)
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_token_counts_and_files_match_reference(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    expected_counts = []
    expected_index = []
    offset = 0
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        expected_index.append(
            (
                doc_id,
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4").tobytes()),
            )
        )
        offset += len(ids) + 1
    assert_same_rows(queries.token_counts(spark, data_dir).collect(), expected_counts)
    assert_same_rows(
        queries.huffman_token_files(spark, data_dir).collect(), expected_index
    )


def test_sentencepiece_round_trip_matches_reference(spark, data_dir, texts):
    reference = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_TOKENIZER)
    )
    encoded = zip(texts.items(), reference.encode(list(texts.values()), add_eos=True))
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(reference.decode(ids)),
            len(text.encode()),
        )
        for (doc_id, text), ids in encoded
    ]
    assert_same_rows(
        queries.sentencepiece_round_trip(spark, data_dir).collect(), expected
    )


def test_fingerprints_map_one_to_one_to_distinct_texts(spark, data_dir, texts):
    rows = queries.document_fingerprints(spark, data_dir).orderBy("doc_id").collect()
    assert [row.n_paragraphs for row in rows] == [
        text.count("\n") + 1 for text in texts.values()
    ]
    roots = [row.fingerprint for row in rows]
    assert (
        len(set(roots))
        == len(set(texts.values()))
        == len(set(zip(roots, texts.values())))
    )


@pytest.mark.parametrize("query", [queries.line_dedup, queries.document_fingerprints])
def test_native_query_plans_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, data_dir, query, capsys
):
    query(spark, data_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop",
        capsys.readouterr().out,
    )


def test_flags_only_documents_containing_benchmark_items(spark, data_dir, texts):
    items = read_column_by_id(data_dir, "benchmark", "text").values()
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_decontamination(spark, data_dir)
        .where("contaminated")
        .collect()
    }
    assert flagged_ids and flagged_ids == {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.mark.parametrize(
    ("size", "least_precision_and_recall"), [("sf0.01", 0.75), ("sf0.1", 0.9)]
)
def test_toxicity_on_held_out_documents(
    spark, test_data, size, least_precision_and_recall
):
    data_dir = str(test_data / size)
    labelled = (
        queries.toxicity(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in labelled
    )
    toxic, predicted = np.array(
        [(row.toxic, row.predicted) for row in labelled if row.held_out]
    ).T
    assert (toxic & predicted).sum() > least_precision_and_recall * max(
        toxic.sum(), predicted.sum()
    )


def test_page_languages_match_url_paths(spark, data_dir):
    urls = read_column_by_id(data_dir, "pages", "url")
    rows = queries.page_languages(spark, data_dir).collect()
    assert len(rows) == len(urls)
    for lang_col in ("lang", "text_lang"):
        assert (
            np.mean([f"/{row[lang_col]}/" in urls[row.page_id] for row in rows]) > 0.97
        )


def test_each_pipeline_stage_processes_previous_stage_output(spark, data_dir):
    item = max(read_column_by_id(data_dir, "benchmark", "text").values(), key=len)
    # Synthetic rows: a toxic text, ten texts that share a footer but are not near-duplicates, and a contaminated text.
    toxic_row = (20, "You stupid idiot, you pathetic worthless moron.")
    footer_rows = [
        (30 + n, f"{make_text(30, n)}\n{make_text(20, 'footer')}") for n in range(10)
    ]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            toxic_row,
            *footer_rows,
            (40, make_text(31, 0)),
            (50, f"{make_text(30, 50)} {item}"),
        ],
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage[name] = sorted(
            docs.select(docs.doc_id.cast("string"))
            .fillna("none")
            .toArrow()[0]
            .to_pylist()
        )
    assert list(map(len, ids_by_stage.values())) == [23, 23, 17, 16, 16]
    assert ids_by_stage["sentencepiece"] == sorted(
        map(str, [-7, 1, 4, 5, 6, 6, *range(30, 40)])
    )
    decoded_hashes = dict(docs.select("doc_id", "decoded_sha256").collect())
    assert [decoded_hashes[doc_id] for doc_id in (1, 4, 30)] == [
        digest(""),
        digest(LONG_TEXT),
        digest(make_text(30, 0)),
    ]


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    schemas = {
        "documents": "doc_id bigint, text string",
        "labels": "doc_id bigint, toxic int",
    }
    for name, schema in {**schemas, "benchmark": "item_id bigint, text string"}.items():
        pq.write_table(make_arrow_table([], schema), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
