"""Near copies found by signatures against a comparison of all pairs of sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from starmart.llm import minhash_hamming
from tests.llm.rows import documents, empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts: dict[int, str | None], n: int, percent: int) -> dict[int, tuple[int, int, bool]]:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").encode().lower().decode())
        sets[i] = {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and (both := len(sets[a] & sets[b])) and 100 * both >= percent * len(sets[a] | sets[b])
    ]
    group, before = {i: i for i in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def found(docs, **options) -> dict[int, tuple[int, int, bool]]:
    rows = minhash_hamming.group_near_copies(docs, **options).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}


@pytest.mark.parametrize(("n", "percent"), [(2, 80), (5, 80), (3, 90)])
def test_odd_documents(spark, n, percent):
    docs = documents(spark)
    assert found(docs, n=n, percent=percent) == expected({r["doc_id"]: r["text"] for r in docs.collect()}, n, percent)


def test_family_whose_copies_are_not_all_alike(spark):
    """Made-up copies of two texts, edited so much that many pairs miss the limit."""
    rng = random.Random(3)
    texts = {}
    for family in range(2):
        origin = [f"w{rng.randrange(500)}" for _ in range(120)]
        for i in range(60):
            words = list(origin)
            for _ in range(rng.randint(0, 12)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts[100 * family + i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert found(docs, n=2) == expected(texts, 2, 80)


def test_members_of_a_large_group_are_compared_with_few_leaders(spark, monkeypatch):
    """Made-up copies of one text, each with a few other words."""
    rng = random.Random(5)
    origin, texts = [f"w{i}" for i in range(200)], {}
    for i in range(300):
        texts[i] = list(origin)
        for _ in range(4):
            texts[i][rng.randrange(200)] = f"x{rng.randrange(10**6)}"
    compared, confirm = [], minhash_hamming._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirm(pairs, *args)

    monkeypatch.setattr(minhash_hamming, "_confirmed", counted)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {component for _, component, _ in found(docs, n=2).values()} == {0}
    assert compared[0] <= 6 * len(texts)


def test_signatures_within_reach_meet(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(200):
        one = rng.integers(-30000, 30000, minhash_hamming.SYMBOLS)
        other = one.copy()
        other[rng.permutation(minhash_hamming.SYMBOLS)[: 2 * minhash_hamming.CHUNKS - 1]] += 1
        rows += [(i, one.tolist()), (i, other.tolist())]
    keys = spark.createDataFrame(rows, "i int, signature array<short>").select("i", minhash_hamming._chunk_keys().alias("keys"))
    met = {}
    for r in keys.collect():
        met.setdefault(r["i"], []).append(set(r["keys"]))
    assert all(a & b for a, b in met.values())


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (4, text), (4, text), (3, text + " more"), (9, None)]
    marked = minhash_hamming.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, (tuple(r) for r in marked.collect()))) == sorted(map(str, [
        (None, 46, None, True), (4, 46, 3, False), (4, 46, 3, False), (3, 47, 3, True), (9, 0, 9, True),
    ]))
    assert minhash_hamming.group_near_copies(empty(spark)).count() == 0
