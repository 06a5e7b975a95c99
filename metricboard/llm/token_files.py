"""Store a corpus as a single compressed stream of token ids, with random access for training jobs.

A stream is a directory of two Parquet tables, which Spark commits safely on any file system:

- ``segments``, partitioned into ``shard=N`` directories in document id order. Each row holds a few hundred thousand
  token ids from consecutive whole documents: its ``start`` and ``end`` offsets in the stream, the ``doc_ids`` and
  their ``lengths``, the Huffman-coded ``bits``, and ``checkpoints``, the bit offset of each block of 512 ids.
- ``codebook``, the code length (``code_bits``) of each ``token_id``, which determines the canonical Huffman code.
  It is written last, so a partially written stream cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from metricboard.llm.byte_bpe import ChunkEncoder, load_tokenizer, read_tokenizer_json
from metricboard.llm.corpus import select_keyed_texts, materialize
from metricboard.llm.huffman import CanonicalCode, compute_code_lengths
from metricboard.llm.ragged import Ragged
from metricboard.llm.tasks import Batches, Columns, map_batches, split_batches

_DOCUMENTS_SCHEMA = "start long, end long, doc_ids array<long>, lengths array<long>"
_TOKENIZED_SCHEMA = f"shard int, {_DOCUMENTS_SCHEMA}, ids binary, counts array<struct<token_id: int, count: long>>"
_SEGMENTS_SCHEMA = (
    f"{_DOCUMENTS_SCHEMA}, checkpoints array<long>, bits binary, shard int"
)
_CODEBOOK_SCHEMA = "token_id int, code_bits int"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int = 0,
    max_bits: int = 18,
) -> None:
    """Tokenize ``docs`` and write the token ids to ``path``, which must not already contain a stream.

    Each row is encoded with the byte-level BPE tokenizer at ``tokenizer_path`` and terminated by ``end_id``. All
    files share one Huffman code, built from corpus-wide token counts, with code lengths limited to ``max_bits``.

    Rows are sorted by ascending id, with nulls last and ties broken by text hash. Duplicate rows are kept. A null or
    empty text is encoded as just ``end_id``, an empty table produces an empty stream, and other columns are ignored.
    """
    definition = read_tokenizer_json(tokenizer_path)
    id_type = np.min_scalar_type(
        max(end_id, *load_tokenizer(definition).get_vocab().values())
    )
    sort_keys = ["doc.order", "doc.text_hash"]
    sorted_texts = (
        select_keyed_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    tokenized = materialize(
        map_batches(
            sorted_texts,
            partial(_tokenize, definition, end_id, id_type),
            _TOKENIZED_SCHEMA,
        )
    )

    # Only one value per token id and one per shard are collected to the driver.
    counts = tokenized.select(inline("counts")).groupBy("token_id").sum("count")
    lengths = compute_code_lengths(_to_dense_array(counts), max_bits)
    shard_sizes = _to_dense_array(tokenized.groupBy("shard").max("end"))
    compress = partial(
        _compress, lengths, np.cumsum(shard_sizes) - shard_sizes, id_type
    )

    segments = map_batches(
        tokenized.drop("counts"), compress, _SEGMENTS_SCHEMA
    ).sortWithinPartitions("shard", "start")
    segments.write.partitionBy("shard").parquet(f"{path}/segments", compression="none")
    used_ids = np.flatnonzero(lengths)
    codebook = pa.table(
        {
            "token_id": used_ids.astype(np.int32),
            "code_bits": lengths[used_ids].astype(np.int32),
        }
    )
    docs.sparkSession.createDataFrame(codebook, _CODEBOOK_SCHEMA).coalesce(
        1
    ).write.parquet(f"{path}/codebook")


def read_token_files(
    spark: SparkSession, path: str, *, start: int = 0, end: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for the stored documents (all of them by default).

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. If ``start`` or ``end`` is given, only
    documents that begin in that range of the stream are returned, and only their blocks are decoded.
    """
    lengths = _to_dense_array(
        spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/codebook")
    )
    end = np.iinfo(np.int64).max if end is None else end
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    segments = segments.where((col("end") > start) & (col("start") < end))
    decompress = partial(_decompress, lengths, start, end)
    return map_batches(
        segments, decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(
    definition: str, end_id: int, id_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    """Tokenize a shard, yielding one row per batch with shard-relative offsets and zstd-compressed token ids."""
    encoder = ChunkEncoder(definition)
    shard = TaskContext.get().partitionId()
    start = 0
    for batch in split_batches(batches):
        encoded = encoder.encode(batch["text"])
        ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
        counts = np.bincount(ids)
        used_ids = np.flatnonzero(counts)
        yield [
            pa.array([shard]),
            pa.array([start]),
            pa.array([start + len(ids)]),
            _to_single_list_array(batch["doc_id"]),
            _to_single_list_array(encoded.lengths() + 1),
            pa.array([zstandard.compress(ids.astype(id_type).tobytes(), level=1)]),
            _to_single_list_array(
                pa.StructArray.from_arrays(
                    [used_ids, counts[used_ids]], ["token_id", "count"]
                )
            ),
        ]
        start += len(ids)


def _compress(
    lengths: np.ndarray, shard_starts: np.ndarray, id_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    code = CanonicalCode(lengths)
    for row in _iter_single_row_batches(batches):
        bits, checkpoints = code.encode(
            np.frombuffer(zstandard.decompress(row["ids"][0].as_py()), id_type)
        )
        start, end = (
            row[name].to_numpy() + shard_starts[row["shard"].to_numpy()]
            for name in ("start", "end")
        )
        yield [
            start,
            end,
            row["doc_ids"],
            row["lengths"],
            _to_single_list_array(checkpoints),
            pa.array([bits]),
            row["shard"],
        ]


def _decompress(
    lengths: np.ndarray, start: int, end: int, batches: Batches
) -> Iterator[Columns]:
    code = CanonicalCode(lengths)
    for row in _iter_single_row_batches(batches):
        doc_lengths = row["lengths"].flatten().to_numpy()
        segment_start = row["start"][0].as_py()
        offsets = np.concatenate([[0], np.cumsum(doc_lengths)])
        first, last = np.searchsorted(offsets[:-1] + segment_start, [start, end])
        ids = code.decode(
            row["bits"][0].as_py(),
            row["checkpoints"].flatten().to_numpy(),
            offsets[first],
            offsets[last],
        )
        buffers = [
            None,
            pa.py_buffer(4 * (offsets[first : last + 1] - offsets[first])),
            pa.py_buffer(ids.astype("<u4")),
        ]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), last - first, buffers)
        yield [
            row["doc_ids"].flatten()[first:last],
            offsets[first:last] + segment_start,
            doc_lengths[first:last],
            packed_ids,
        ]


def _iter_single_row_batches(batches: Batches) -> Batches:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return Ragged(values, np.array([0, len(values)])).to_arrow()


def _to_dense_array(df: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array, filling missing indices with 0."""
    indices, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(indices.max(initial=0) + 1, np.int64)
    dense[indices] = values
    return dense
