"""Spelling groups and centroid clusters against plain versions of the same rules."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import pytest

from starmart.llm import centroids, spelling_variants
from tests.llm.rows import documents, empty


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(texts: list[str | None]) -> set[tuple]:
    runs = [w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in runs)
    n = {w: k for w, k in counts.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 10 * n[w] else None for w, v in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("index_words", [50_000, 20])
def test_spellings(spark, index_words):
    """Small indexes make places that many words share into grids; the words are made up."""
    rng = random.Random(2)
    stems = ["".join(rng.choices("abß", k=rng.randint(6, 9))) for _ in range(40)]
    words = [w for i, w in enumerate(stems) for _ in range(4 ** (i % 5))]
    for w in stems * 6:
        at = rng.randrange(len(w) + 1)
        words += [w[:at] + rng.choice("abñ") + w[at + rng.randint(0, 1) :]] * rng.randint(1, 30)
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "÷×÷×÷×÷ ÷×÷×÷×÷", "aaaaaaa aaaaaaa aaaaaaaa AAAAAAAA", "Ünlücké ünlücké " * 2, "y" * 3000 + " " + "y" * 3000 + "1" + "y" * 2999]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {tuple(r) for r in spelling_variants.group_spellings(docs, index_words=index_words).collect()}
    assert found == plain_groups(texts)


def test_documents_without_words(spark):
    assert spelling_variants.group_spellings(empty(spark)).count() == 0
    texts = [r["text"] for r in documents(spark).collect()]
    assert {tuple(r) for r in spelling_variants.group_spellings(documents(spark)).collect()} == plain_groups(texts)


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int) -> set[tuple]:
    centers = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centers))
    for _ in range(rounds):
        members = collections.defaultdict(list)
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        for j, m in members.items():
            centers[j] = [sum(x) // len(m) for x in zip(*m, strict=True)]
    found = {i: nearest(v) for i, v in vectors.items()}
    inertia = collections.Counter()
    for distance, j in found.values():
        inertia[j] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return {(i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, (d, j) in found.items()}


@pytest.mark.parametrize(("count", "k", "spread"), [(400, 16, 1.0), (300, 7, 0.02), (5, 16, 1.0), (40, 1, 1.0)])
def test_clusters(spark, count, k, spread):
    """A small spread leaves few whole numbers, and so many ties and equal vectors."""
    rng = random.Random(count)
    rows = [(i, [rng.gauss(0, spread) for _ in range(6)]) for i in range(count)]
    vectors = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    odd = [(-1, None), (-2, []), (-3, [1.0] * 5), (-4, [1.0] * 5 + [None]), (-5, [math.nan] * 6), (-6, [math.inf] + [0.0] * 5)]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found = centroids.cluster_vectors(df, clusters=k, size=6)
    assert {tuple(r) for r in found.collect()} == plain_clusters(vectors, k, 3)


def test_no_vectors_repeated_rows_and_missing_ids(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, schema), clusters=2, size=2).collect()
    # The equal rows start both centroids. All rows go to the first, which moves away and leaves the equal ones to the second.
    assert sorted((r["cluster"], r["vec_id"], r["distance"]) for r in found) == [(0, None, 0), (1, 1, 0), (1, 1, 0)]
    with pytest.raises(Exception, match="smaller scale"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0])], schema), size=2).count()
