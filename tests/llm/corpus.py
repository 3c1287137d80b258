"""Small synthetic corpora and helpers for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from millwright.sources.inputs import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Straße İstanbul ΟΔΟΣ Ärger é K",
    "no break em\u0085next\x1cfile line",
    "nul\x00inside 😀 漢字かな 1234 it's !!! <|endoftext|>x<|startoftext|>",
    "same " * 40,
    "\n\nBlank\r\n\n lines \n",
]
LONG_TEXT = " ".join(
    f"w{number % 9973}x{number % 89}" + "\n" * (number % 50 == 0)
    for number in range(60_000)
)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with the given number of partitions."""
    return create_local_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(partitions)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def generate_random_texts(
    seed: int,
    count: int,
    words: Sequence[str],
    max_words: int,
    separators: Sequence[str] = " ",
) -> list[str]:
    """Generate random texts of up to ``max_words`` words. A small vocabulary produces many repeats."""
    rng = random.Random(seed)
    lengths = [rng.randint(0, max_words) for _ in range(count)]
    return [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(length))
        for length in lengths
    ]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]
