"""Small made-up documents with the odd cases every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard string"


def documents(spark, count: int = 60):
    """Invented word salad with nulls, empty texts, copies, near copies and a clashing column name."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(count)]
    texts += [None, "", " \n\t", "a", "a a a a a a", "日本語のテキスト" * 30, texts[3], texts[3], texts[5] + " more"]
    texts += [texts[7][:-20] + "xyz", texts[7].upper(), "\n".join([texts[1]] * 3), "x" * 5000]
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, len(t or ""), "odd") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
