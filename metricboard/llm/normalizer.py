"""SentencePiece text normalization that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

from metricboard.errors import SettingError
from metricboard.llm.ragged import Ragged

SPACE_MARKER = "▁"

_SPACE_MARKER_BYTES = np.frombuffer(SPACE_MARKER.encode(), np.uint8)
_SPACE = ord(" ")

# Protobuf field numbers, one line per message: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Enum values for the model type and the piece type, respectively.
_BPE, _USER_DEFINED = 2, 4


def disable_normalization(model_proto: bytes) -> bytes:
    """Return the serialized model with normalization disabled, for text that is already normalized.

    Appending the overrides is enough, because later protobuf fields replace earlier ones.
    """
    overrides = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model_proto + bytes([_NORMALIZER_SPEC << 3 | 2, len(overrides)]) + overrides


class Normalizer:
    """Applies a SentencePiece model's normalization: its character map, then its whitespace rules."""

    def __init__(self, model_proto: bytes) -> None:
        fields = list(_fields(model_proto))
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise SettingError(
                "only SentencePiece models that mark a space at the start of a piece are supported"
            )
        self.is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        self._prefix = normalizer_spec.get(_DUMMY_PREFIX, True)
        self._squeeze = normalizer_spec.get(_SQUEEZE_SPACES, True)
        charsmap = normalizer_spec.get(_CHARACTER_MAP)
        self._map = (
            CharacterMap(charsmap, _parse_user_defined_symbols(fields))
            if charsmap
            else None
        )

    def normalize(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        """Return each text's normalized bytes and alignment: each byte's source offset, followed by the end offset."""
        normalized = texts
        source_offsets = _character_starts(texts.values)
        is_blank = texts.values == _SPACE
        if self._map:
            match_starts, lengths, replacements = self._map.matches(texts)
            normalized, source_offsets = _replace_byte_ranges(
                normalized, source_offsets, match_starts, lengths, replacements
            )
            is_single_space = (replacements.lengths() == 1) & (
                replacements.reduce(np.maximum) == _SPACE
            )
            is_blank[Ragged.ranges(match_starts, lengths).values] = np.repeat(
                is_single_space, lengths
            )
        if self._squeeze:
            keep_mask = ~_find_redundant_spaces(normalized, source_offsets)
            normalized = normalized.where(keep_mask)
            source_offsets = source_offsets[keep_mask]
        if self._prefix:
            is_nonempty = normalized.lengths() > 0
            row_starts = normalized.bounds[:-1][is_nonempty]
            source_starts = texts.bounds[:-1][is_nonempty]
            if self._squeeze:
                nonblank_offsets = np.flatnonzero(~is_blank)
                source_starts = nonblank_offsets[
                    np.searchsorted(nonblank_offsets, source_starts)
                ]
            normalized = Ragged.of_lengths(
                np.insert(normalized.values, row_starts, _SPACE),
                normalized.lengths() + is_nonempty,
            )
            source_offsets = np.insert(source_offsets, row_starts, source_starts)

        spaces = np.flatnonzero(normalized.values == _SPACE)
        markers = Ragged(
            np.tile(_SPACE_MARKER_BYTES, len(spaces)),
            np.arange(len(spaces) + 1) * len(_SPACE_MARKER_BYTES),
        )
        normalized, source_offsets = _replace_byte_ranges(
            normalized, source_offsets, spaces, np.ones(len(spaces), np.int64), markers
        )
        source_ends = texts.bounds[1:].copy()
        if self._squeeze:
            normalized, source_offsets = _strip_trailing_space_markers(
                normalized, source_offsets, source_ends
            )
        lengths = normalized.lengths() + 1
        alignment = np.insert(
            source_offsets, normalized.bounds[1:], source_ends
        ) - np.repeat(texts.bounds[:-1].astype(np.int32), lengths)
        return normalized, Ragged.of_lengths(alignment, lengths)


class CharacterMap:
    """A precompiled normalization map, stored as a double-array trie followed by null-terminated replacements.

    ``protected_symbols`` pass through unchanged, even if they contain a key.
    """

    def __init__(
        self, charsmap: bytes, protected_symbols: Sequence[bytes] = ()
    ) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._is_key_end = units & 0x100 > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._strings = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._strings == 0)
        self._protected = re.compile(
            b"|".join(map(re.escape, sorted(protected_symbols, key=len, reverse=True)))
        )

    def matches(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return the start offsets, lengths and replacements of the non-overlapping leftmost-longest matches."""
        lengths, replacement_offsets = self._longest_keys(texts)
        if self._protected.pattern:
            content = texts.values.tobytes()
            for start, end in zip(texts.bounds[:-1], texts.bounds[1:]):
                for match in self._protected.finditer(content, start, end):
                    lengths[match.start()], replacement_offsets[match.start()] = (
                        len(match[0]),
                        -1,
                    )
        match_starts = _select_non_overlapping_matches(np.flatnonzero(lengths), lengths)
        match_starts = match_starts[replacement_offsets[match_starts] >= 0]
        starts = replacement_offsets[match_starts]
        spans = Ragged.ranges(
            starts,
            self._terminators[np.searchsorted(self._terminators, starts)] - starts,
        )
        return (
            match_starts,
            lengths[match_starts],
            spans.holding(self._strings[spans.values]),
        )

    def _longest_keys(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest key at each character, via a vectorized trie walk."""
        data = texts.values
        lengths = np.zeros(len(data), np.int32)
        replacement_offsets = np.zeros(len(data), np.int32)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        bytes_available = np.repeat(texts.bounds[1:], texts.lengths())[starts] - starts
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while len(starts):
            byte = data.take(starts + depth, mode="clip")
            nodes, depth = nodes ^ byte, depth + 1
            is_active = (self._labels[nodes] == byte) & (bytes_available >= depth)
            starts = starts[is_active]
            bytes_available = bytes_available[is_active]
            nodes = nodes[is_active]
            is_match = self._is_key_end[nodes]
            nodes = nodes ^ self._offsets[nodes]
            lengths[starts[is_match]], replacement_offsets[starts[is_match]] = (
                depth,
                self._values[nodes[is_match]],
            )
        return lengths, replacement_offsets


def _select_non_overlapping_matches(
    starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Greedily select non-overlapping matches from left to right and return their start offsets."""
    next_indices = np.searchsorted(starts, starts + lengths[starts])
    is_selected = np.ones(len(starts), bool)
    for i in np.flatnonzero(next_indices > np.arange(len(starts)) + 1):
        if is_selected[i]:
            is_selected[i + 1 : next_indices[i]] = False
    return starts[is_selected]


def _replace_byte_ranges(
    texts: Ragged,
    source_offsets: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    replacements: Ragged,
) -> tuple[Ragged, np.ndarray]:
    """Replace ``lengths`` bytes at each of the sorted ``starts``. New bytes inherit the range's first source offset."""
    repeats = np.ones(len(source_offsets), np.int64)
    repeats[Ragged.ranges(starts, lengths).values] = 0
    repeats[starts] = replacements.lengths()
    shifts = np.concatenate([[0], np.cumsum(replacements.lengths() - lengths)])
    data = np.repeat(texts.values, repeats)
    data[Ragged.ranges(starts + shifts[:-1], replacements.lengths()).values] = (
        replacements.values
    )
    return Ragged(
        data, texts.bounds + shifts[np.searchsorted(starts, texts.bounds)]
    ), np.repeat(source_offsets, repeats)


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the start offset of its UTF-8 character."""
    offsets = np.arange(len(data), dtype=np.int32)
    offsets[data & 0xC0 == 0x80] = 0
    return np.maximum.accumulate(offsets)


def _find_redundant_spaces(texts: Ragged, source_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the leading spaces in each replacement that starts a text or follows a space."""
    is_space = texts.values == _SPACE
    offsets = np.arange(len(source_offsets))
    last_non_space = np.maximum.accumulate(np.where(is_space, -1, offsets))
    replacement_start = np.maximum.accumulate(
        np.where(np.diff(source_offsets, prepend=-1) > 0, offsets, 0)
    )
    is_text_start = replacement_start == np.repeat(texts.bounds[:-1], texts.lengths())
    return last_non_space < replacement_start - 1 + is_text_start


def _strip_trailing_space_markers(
    texts: Ragged, source_offsets: np.ndarray, source_ends: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Strip each text's trailing space markers, and update ``source_ends`` in place to where they began."""
    content = texts.values.tobytes()
    marker = SPACE_MARKER.encode()
    keep_mask = np.ones(len(source_offsets), bool)
    for row, (start, end) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:])):
        while content.endswith(marker, start, end):
            end -= len(marker)
            keep_mask[end : end + len(marker)], source_ends[row] = (
                False,
                source_offsets[end],
            )
    return texts.where(keep_mask), source_offsets[keep_mask]


def _parse_user_defined_symbols(
    model_fields: Sequence[tuple[int, int | bytes]],
) -> list[bytes]:
    pieces = (
        dict(_fields(value))
        for field_number, value in model_fields
        if field_number == _PIECE
    )
    return [
        piece[_PIECE_TEXT]
        for piece in pieces
        if piece.get(_PIECE_TYPE) == _USER_DEFINED
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Varints are integers; other values are raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
