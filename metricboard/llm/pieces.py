"""SentencePiece encoding that knows which source bytes each piece came from, and decoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from metricboard.errors import SettingError
from metricboard.llm.corpus import select_texts
from metricboard.llm.normalizer import SPACE_MARKER, Normalizer, disable_normalization
from metricboard.llm.ragged import Ragged
from metricboard.llm.tasks import Batches, Columns, map_batches, map_texts
from metricboard.llm.words import WordCache, as_list, split_at_offsets, utf8_bytes


def encode_pieces(
    docs: DataFrame, model_path: str, *, add_end: bool = True, decode: bool = False
) -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` of every row, and with ``decode`` the ``decoded`` text of those ids.

    The ids are those that the ``sentencepiece`` library gives for the model at ``model_path``, without sampling.
    Piece ``i`` came from the UTF-8 bytes ``offsets[i]`` up to ``offsets[i + 1]`` of the text as it was before
    normalization. Where several pieces share a source character, the last has its bytes and the others have an
    empty span, as the end id does.

    A null or empty text has the end id only. Texts of any length are encoded whole, repeated rows and null ids
    are kept, and other columns are ignored. Nothing is shuffled.
    """
    model = Path(model_path).read_bytes()
    if add_end and _load_model(model).library.eos_id() < 0:
        raise SettingError(f"{model_path} has no end id")
    schema = "ids array<int>, offsets array<int>" + (
        ", decoded string" if decode else ""
    )
    return map_texts(
        select_texts(docs),
        partial(_PieceEncoder, model, add_end, decode),
        schema,
        keep=["doc_id"],
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and the ``decoded`` text of every row's ``ids``. Null ids are skipped, and a null list is empty."""
    model = Path(model_path).read_bytes()

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [
                batch["doc_id"],
                _load_model(model).decode(Ragged.of_arrow(batch["ids"])),
            ]

    ids = array_compact(col("ids").cast("array<int>")).alias("ids")
    return map_batches(
        encoded.select(col("doc_id").cast("long"), ids),
        decode,
        "doc_id long, decoded string",
    )


class _SentencePieceModel:
    """A model file, taken apart into normalization, segmentation and decoding."""

    def __init__(self, model: bytes) -> None:
        self.normalizer = Normalizer(model)
        self.library = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(
            model_proto=disable_normalization(model)
        )
        ids = list(range(self.library.get_piece_size()))
        pieces = self.library.id_to_piece(ids)
        self._widths = np.where(
            self.library.is_byte(ids), 1, [len(piece.encode()) for piece in pieces]
        )
        self._words_stand_alone = (
            self.normalizer.is_bpe
            and SPACE_MARKER in pieces
            and not any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces)
        )

    def split(self, normalized: Ragged) -> Ragged:
        """Each text cut before every run of space marks, if no merge can cross that place, or else whole."""
        if not self._words_stand_alone:
            return split_at_offsets(normalized, normalized.bounds)
        data, (first, second, third) = normalized.values, SPACE_MARKER.encode()
        marks = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        return split_at_offsets(normalized, marks[np.diff(marks, prepend=-4) > 3])

    def segment(self, chunks: pa.Array) -> Ragged:
        """For each normalized chunk, the id of each piece beside the number of bytes that it covers."""
        strings = as_list(chunks)
        ids = Ragged.of_lists(
            self._segmenter.encode(strings, num_threads=1) if strings else [], np.int32
        )
        widths = self._widths[ids.values].astype(np.int32)
        for row in np.unique(ids.owners()[ids.values == self.library.unk_id()]):
            surfaces = self._segmenter.encode_as_pieces(strings[row])
            widths[ids.bounds[row] : ids.bounds[row + 1]] = [
                len(surface.encode()) for surface in surfaces
            ]
        return ids.holding(np.column_stack([ids.values, widths]))

    def decode(self, ids: Ragged) -> pa.Array:
        """The library's text for each row of ids."""
        rows = zip(ids.bounds[:-1], ids.bounds[1:])
        return pa.array(
            [
                self.library.decode(ids.values[start:end].tolist()) or ""
                for start, end in rows
            ],
            pa.string(),
        )


@lru_cache(maxsize=2)
def _load_model(model: bytes) -> _SentencePieceModel:
    return _SentencePieceModel(model)


class _PieceEncoder:
    """Encodes one task's texts, segmenting each distinct word once."""

    def __init__(self, model: bytes, add_end: bool, decode: bool) -> None:
        self._model = _load_model(model)
        self._add_end = add_end
        self._decode = decode
        self._lexicon = WordCache(self._model.segment)

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        normalized, alignment = self._model.normalizer.normalize(
            utf8_bytes(batch["text"])
        )
        pieces = self._lexicon.expand(self._model.split(normalized))
        ids = pieces.holding(pieces.values[:, 0])
        widths = pieces.values[:, 1]
        # The alignment has one more entry per text than the normalized bytes have.
        offsets = pieces.holding(
            alignment.values[np.cumsum(widths) - widths + pieces.owners()]
        )
        text_ends = alignment.values[alignment.bounds[1:] - 1]
        offsets = _append_to_rows(offsets, text_ends)
        if self._add_end:
            ids = _append_to_rows(ids, self._model.library.eos_id())
            offsets = _append_to_rows(offsets, text_ends)
        return [
            ids.to_arrow(),
            offsets.to_arrow(),
            *([self._model.decode(ids)] if self._decode else []),
        ]


def _append_to_rows(rows: Ragged, last: np.ndarray | int) -> Ragged:
    return Ragged.of_lengths(
        np.insert(rows.values, rows.bounds[1:], last), rows.lengths() + 1
    )
