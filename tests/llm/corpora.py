"""Small corpora for the operator tests; all their texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns that a caller's table may have besides; their names are those the operators use themselves.
EXTRA = ("score", "line", "seed", "block", "n", "shard", "component", "word", "id", "v", "__kept")


def prose(seed: int, words: int) -> str:
    """Words drawn evenly from a vocabulary of 5,000, so that two texts share next to nothing."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(words))


def documents(spark, texts, first_id: int = 0, sites: int = 20):
    """A documents table with extra columns; texts may be (doc_id, text) pairs."""
    rows = [(t if isinstance(t, tuple) else (first_id + i, t)) for i, t in enumerate(texts)]
    rows = [(i, t, "en", f"site{at % sites}", len(t or "")) for at, (i, t) in enumerate(rows)]
    df = spark.createDataFrame(rows, SCHEMA)
    for name in EXTRA:
        df = df.selectExpr("*", f"'x' as `{name}`")
    return df
