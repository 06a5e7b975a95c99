"""Loading, text chunking and encoding for byte-level BPE tokenizers in the ``tokenizers`` file format."""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from metricboard.errors import SettingError
from metricboard.llm.ragged import Ragged
from metricboard.llm.words import WordCache, as_list, split_at_offsets, utf8_bytes

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Limits memory use: the tokenizers library holds about 100 bytes per token in each call.
_CHUNKS_PER_CALL = 2000


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON text and validate that it uses GPT-2-style pre-tokenization and merging."""
    json_text = Path(path).read_text(encoding="utf-8")
    definition = json.loads(json_text)
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        model.get(option) for option in unsupported_options
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n,.")
        for token in definition["added_tokens"]
    )
    modifies_text = definition.get("normalizer") or pre_tokenizer.get(
        "add_prefix_space"
    )
    if modifies_text or not (is_plain_bpe and is_byte_level and added_tokens_supported):
        raise SettingError(f"{path} is not a plain byte-level BPE tokenizer")
    return json_text


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a ``Tokenizer`` from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_chunks(texts: pa.Array) -> Ragged:
    """Split each text into roughly one chunk per word, only at boundaries that no token can span.

    Splits occur before a space or line feed that follows a non-whitespace character, and between an ASCII
    letter and a comma or period. Concatenating the chunks' tokens therefore gives the tokens of the full text.
    """
    text_bytes = utf8_bytes(texts)
    data = text_bytes.values
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[space_offsets - 1]
    after_space = (prev_bytes <= ord(" ")) | (
        (prev_bytes >= 0x80) & np.isin(data[space_offsets - 2], _WIDE_SPACE_BYTES)
    )
    punct_offsets = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lower = data[punct_offsets - 1] | 0x20
    return split_at_offsets(
        text_bytes,
        np.concatenate(
            [
                space_offsets[~after_space],
                punct_offsets[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
            ]
        ),
    )


class ChunkEncoder:
    """Encoder that caches token ids per distinct chunk and gives the same ids as tokenizing the full text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._token_bytes = _token_bytes(definition)
        self._lexicon = WordCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. No special tokens are added, but any present in the text get their ids."""
        return self._lexicon.expand(split_chunks(texts))

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        strings, id_batches = as_list(chunks), []
        for start in range(0, len(strings), _CHUNKS_PER_CALL):
            batch = [strings[start : start + _CHUNKS_PER_CALL]]
            id_batches.append(
                self._tokenizer.encode_batch_fast(
                    batch, is_pretokenized=True, add_special_tokens=False
                )[0].ids
            )
        ids = Ragged.of_lists(id_batches, np.int32).values
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), utf8_bytes(chunks).bounds, "right"
            ),
        )


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> np.ndarray:
    """Return each token's byte length, indexed by id. The vocabulary represents each byte as one character."""
    tokenizer = load_tokenizer(definition)
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths
