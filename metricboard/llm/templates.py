"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from metricboard.llm.ragged import Ragged
from metricboard.llm.words import (
    WordCache,
    as_list,
    reduce_windows,
    hash_pair,
    split_words,
    window_starts,
)

# A token is a 64-bit hash of its lowercase text, with the two lowest bits replaced by the token kind.
WORD, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

# The next bit marks a token with no trailing punctuation other than a hyphen. It is cleared when slots are merged.
_MERGEABLE_FLAG = 4

# Windows with fewer plain words, such as a row of numbers, are not templated: their slot values must match too.
_MIN_WORDS = 3

# Longer runs of names or numbers are treated as a heading or table rather than a single value.
_MAX_SLOT_TOKENS = 3

_TOKEN_PATTERN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[%$€£¥°]")

# Spelled-out English numbers.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
)

# Symbols and singular English names for units of currency, length, mass, volume and time.
_UNIT_SYMBOLS = "% $ € £ ¥ ° usd eur gbp mm cm m km ft yd mi mph mg g kg oz lb lbs ml l gal sec min hr hrs"
_UNIT_NAMES = """percent degree cent dollar euro millimeter millimetre centimeter centimetre meter metre kilometer
    kilometre inch foot yard mile acre milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year"""
_UNITS = frozenset(
    [
        *_UNIT_SYMBOLS.split(),
        *_UNIT_NAMES.split(),
        *(f"{name}s" for name in _UNIT_NAMES.split()),
        "inches",
        "feet",
    ]
)

# English words that often start a sentence and are not treated as names when capitalized.
_SENTENCE_OPENERS = frozenset(
    """after all an and as at before but by calculate each every find for from given he her his how if in it its let
    on she so some suppose that the their then there these they this to we what when where which who why with
    you""".split()
)


@dataclass(frozen=True)
class TemplateWindows:
    """Template ``hashes`` for every sliding window of ``size`` tokens, with one row per text."""

    tokens: Ragged
    hashes: Ragged
    size: int

    def to_arrow(self, window_indices: Ragged, row_offsets: np.ndarray) -> pa.Array:
        """Return ``position`` (relative to the row offset), ``template`` and ``slots`` for each row's windows."""
        text_indices = (
            np.searchsorted(self.hashes.bounds, window_indices.values, side="right") - 1
        )
        window_tokens = _gather_windows(
            self.tokens,
            window_indices.values
            + (self.tokens.bounds - self.hashes.bounds)[text_indices],
            self.size,
        )
        slots = window_tokens.holding(window_tokens.values.view(np.int64)).where(
            window_tokens.values & KIND_MASK != WORD
        )
        templates = self.hashes.values[window_indices.values].view(np.int64)
        positions = window_indices.values - row_offsets[window_indices.owners()]
        return window_indices.to_structs(
            position=positions, template=templates, slots=slots.to_arrow()
        )


class TemplateParser:
    """Per-task parser that converts texts to template windows, ignoring case, whitespace and punctuation.

    Capitalized words are treated as names. Short runs of adjacent names or numbers are merged into a single slot.
    """

    def __init__(self, size: int) -> None:
        self._size = size
        self._lexicon = WordCache(
            lambda words: Ragged.of_lists(
                list(map(_tokenize_word, as_list(words))), np.uint64
            )
        )

    def windows(self, texts: pa.Array) -> TemplateWindows:
        """Return all template windows in ``texts``."""
        tokens = _merge_slots(self._lexicon.expand(split_words(texts)))
        kinds = tokens.values & KIND_MASK
        is_word = kinds == WORD
        hashes = reduce_windows(
            tokens.holding(np.where(is_word, tokens.values, kinds)), self._size
        )
        starts = window_starts(tokens, self._size).values
        cumulative_words = np.concatenate([[0], np.cumsum(is_word)])
        literal_indices = np.flatnonzero(
            cumulative_words[starts + self._size] - cumulative_words[starts]
            < _MIN_WORDS
        )
        hashes.values[literal_indices] = reduce_windows(
            _gather_windows(tokens, starts[literal_indices], self._size), self._size
        ).values
        return TemplateWindows(tokens, hashes, self._size)


def _tokenize_word(word: str) -> list[int]:
    if word.isalpha():
        return [_encode_token(word) | _MERGEABLE_FLAG]
    matches = _TOKEN_PATTERN.finditer(word)
    return [
        _encode_token(match[0])
        | (_MERGEABLE_FLAG if word[match.end() : match.end() + 1] in ("", "-") else 0)
        for match in matches
    ]


def _encode_token(text: str) -> int:
    lower = text.lower()
    if lower in _UNITS:
        kind = UNIT
    elif lower in _NUMBER_WORDS or text[0].isdigit():
        kind = NUMBER
    elif text[0].isupper() and not text.isupper() and lower not in _SENTENCE_OPENERS:
        kind = NAME
    else:
        kind = WORD
    return xxh3_64_intdigest(lower.encode()) >> 3 << 3 | kind


def _merge_slots(tokens: Ragged) -> Ragged:
    """Merge short runs of slot tokens of the same kind, such as "Mary Ann" or "twenty-five", into one token."""
    flags = tokens.values.astype(np.uint8)
    kinds = flags & KIND_MASK
    values = tokens.values & ~np.uint64(_MERGEABLE_FLAG)
    is_continuation = np.zeros(len(values) + 1, bool)
    is_continuation[1:-1] = (
        (kinds[1:] == kinds[:-1])
        & (kinds[1:] != WORD)
        & (flags[:-1] & _MERGEABLE_FLAG > 0)
    )
    is_continuation[tokens.bounds] = False
    continuation_indices = np.flatnonzero(is_continuation)
    runs = Ragged(
        continuation_indices,
        np.append(
            np.flatnonzero(~is_continuation[continuation_indices - 1]),
            len(continuation_indices),
        ),
    )
    is_continuation[continuation_indices] = (runs.lengths() < _MAX_SLOT_TOKENS)[
        runs.owners()
    ]
    runs = runs.where(is_continuation[continuation_indices])
    offsets = runs.positions() + 1
    np.add.at(
        values,
        runs.values - offsets,
        hash_pair(values[runs.values], offsets.astype(np.uint64)) << 3,
    )
    return tokens.holding(values).where(~is_continuation[:-1])


def _gather_windows(tokens: Ragged, starts: np.ndarray, size: int) -> Ragged:
    indices = Ragged.ranges(starts, np.full(len(starts), size))
    return indices.holding(tokens.values[indices.values])
