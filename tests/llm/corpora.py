"""Small synthetic corpora for the tests."""

from datetime import datetime
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "entry",
    "digest",
    "keeper",
    "document",
    "block",
    "repeat",
    "kept",
    "spans",
    "score",
    "toxic",
    "host",
    "path",
    "lines",
    "page",
    "shard",
    "total",
    "token",
    "_metadata",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no five-word shingle."""
    rng = Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, num_changes: int, seed: int) -> str:
    """Return the text with ``num_changes`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus a map and a timestamp column."""
    clashing_cols = [
        F.lit(name).alias(name)
        for name in INTERNAL_COLUMN_NAMES
        if name not in df.columns
    ]
    map_col = F.create_map(F.lit("k"), F.lit(1))
    timestamp_col = F.lit(datetime(2025, 3, 9, 12))
    return df.select(
        "*", *clashing_cols, map_col.alias("tags"), timestamp_col.alias("seen")
    )
