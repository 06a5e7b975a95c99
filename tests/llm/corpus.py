"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

# Column names that the operators use internally.
COLLIDING_COLUMNS = "doc row key line lines dropped kept score spans bag root bucket tree ids windows n_tokens".split()

# Texts that tokenizers tend to get wrong.
EDGE_CASE_TEXTS = [
    *[
        " ",
        "\n",
        "  two  spaces  ",
        "a \n\n b\r\n\tc",
        "it's we'll 'tis I'M",
        "x,y.z,, ..a.",
        "1234567 3.14,15",
    ],
    *[
        "a  b　 c  d\x85 e\x1f f",
        "é è. ñ, ß x",
        "日本語 のテキスト",
        "👩‍👩‍👧 🙂 \U0010ffff",
        "\x00 nul﻿ �",
    ],
    *[
        "<|endoftext|>",
        "a  <|endoftext|> b<|endoftext|><|endoftext",
        "<s> </s> <unk> <0x41>",
        "▁ a▁▁ b ▁",
        "aaaaaaa",
    ],
]


def words(count: int, seed: object) -> list[str]:
    """Generate random words. Different seeds produce lists with almost no overlap."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abdefgiklmnoprstu", k=rng.randint(5, 8)))
        for _ in range(count)
    ]


def make_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id`` and ``text``, followed by ``COLLIDING_COLUMNS``."""
    docs = make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


LONG_TEXT = "\n".join(
    " ".join(f"w{line}x{position}" for position in range(40)) for line in range(1500)
)
DUPLICATE_TEXT = make_text(60, "same")

# Covers null, blank and very long texts, a duplicate row, a duplicate id with different texts, and null ids.
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, LONG_TEXT),
        (5, DUPLICATE_TEXT),
        (5, DUPLICATE_TEXT),
    ],
    *[
        (6, make_text(60, "one")),
        (6, make_text(60, "two")),
        (None, DUPLICATE_TEXT),
        (None, None),
        (-7, "Short."),
    ],
]
