"""Builders for small corpora. All texts, credentials and insults here are made up for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyport.sources.memory import from_rows

SYLLABLES = {
    "north": "ka ke ki ko ku ta te ti to tu na ne ni no nu".split(),
    "south": "bra bre dro dru lis los mar mer zal zol vi va".split(),
    "east": "шо ша ми мо да де лу ли ры ра".split(),
}


def generate_text(seed: int, num_words: int = 80, language: str = "north") -> str:
    """Generate ``num_words`` words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words)


# Null, empty and very long texts, duplicate rows, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, generate_text(903, 60_000)),
    (904, generate_text(904)),
    (904, generate_text(904)),
    (904, generate_text(905)),
    (None, generate_text(906)),
    (None, None),
    (-907, "\U0001d433 Ünï cöde\x00 İ é \x1f"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with at most three partitions."""
    return from_rows(spark, rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a string column for each space-separated name, plus one whose name needs quoting."""
    return df.withColumns({name: lit("theirs") for name in [*names.split(), "a.b c"]})
