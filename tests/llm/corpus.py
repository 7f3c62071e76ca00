"""Helpers for building small test corpora. All text in this directory is synthetic."""

import random
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recallgap.llm.tokenization import TOKEN_DTYPE, resolve_tokenizer_path
from tests.support import make_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """
    row size block rank start end offset piece length ids bucket hub root source key version part
    passages words word place score label template leaf cell kept keep position count perspective
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "It's  two\n\nlines, isn't it?!\r\n",
    "<|endoftext|> x<|endoftext|><|startoftext|>  <|endoftext",
    "İstanbul. ΟΔΟΣ, e\u0301. \u0958! 日本語\u3000テキスト 🙂🙂\u00a0 \u00a0x \u2003\u0085y\x00\x1f z",
    "1234567890 3.14 " + "a" * 300 + " " * 40 + "=" * 200,
]


def prose(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=5)) for _ in range(count)
    ]


def replace_words(words: list[str], *positions: int, mark: object = "") -> list[str]:
    """Return a copy of `words` with the words at the given positions replaced."""
    return [
        f"new{mark}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame from texts or word lists (IDs start at 0), or from (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    rows = [(n, " ".join(text) if isinstance(text, list) else text) for n, text in rows]
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to test for name collisions. Every second added column is null."""
    values = [F.lit("extra"), F.lit(None).cast("string")]
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns({name: values[n % 2] for n, name in enumerate(names)})


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_DTYPE).tolist()
