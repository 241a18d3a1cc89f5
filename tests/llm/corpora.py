"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from driftgate.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "  leading, and trailing \n\n",
    "naïve café ́mark İstanbul ΟΔΟΣ straße nbsp em\x1cfile\x85next",
    "漢字とかな、そして絵文字 🙂🙂 \U00020000 \x00 nul",
    "<|endoftext|> <s> </s> <unk> <0x41> it's we'll 12345",
    "a" * 700,
    "ab " * 300,
    " " * 70 + "x",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words, with little overlap between seeds."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Create a multi-partition documents DataFrame, with extra columns to test name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit("other") for name in extra_columns})
