"""Helpers for building small synthetic corpora for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import dicts, frame


def prose(seed: int, num_words: int) -> str:
    """Generate text from random words. Texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return frame(
        spark,
        "doc_id long, text string",
        ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
    )


def column(df: DataFrame, name: str, order: str = "doc_id") -> list:
    return [row[name] for row in sorted(dicts(df), key=lambda row: row[order])]
