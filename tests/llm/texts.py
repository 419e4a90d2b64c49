"""Made-up documents for the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone cloud amber field lantern copper meadow harbor violet cedar falcon marble winter garden".split()


def prose(seed: int, n_words: int) -> str:
    """Words drawn at random, some joined into new ones so that texts differ."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS + [""] * 5) for _ in range(n_words))


def documents(spark: SparkSession, texts: list[str | None], parts: int = 3) -> DataFrame:
    """A documents table with columns whose names the operators also use for their own."""
    rows = [(i, t, "en", "web", len(t or ""), "own", 1.5, "kept") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, mix string, score double, kept string"
    return spark.createDataFrame(rows, schema).repartition(parts)
