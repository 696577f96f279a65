"""Mixing sources to target sizes by balanced sampling.

Every source gets a target size; its documents are then repeated a whole
number of times, plus once more with the remaining probability.  Which
documents get the extra turn is decided by the cube method: the
probabilities move along directions that change neither the expected
number of documents nor the expected number of tokens, until each is 0 or
1.  At most two documents of a block stay undecided; those of all blocks
are balanced again together, and only a source's last few are left to a
small landing problem, which is solved outright.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import WORD, content_key, named, read_table, whole_text
from starmart.session import cut_lineage

# Documents balanced together in one step; more of a source form more blocks.
BLOCK = 4000
SURE = 1e-9
# Documents of a source left to the landing problem, besides the two that the walk leaves.
LANDING = 12


def share_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most_repeats: float) -> list[float]:
    """A target per source in proportion to its weight, none above ``most_repeats`` times its size."""
    targets = [0.0] * len(sizes)
    free = [i for i, (size, weight) in enumerate(zip(sizes, weights, strict=True)) if size > 0 and weight > 0]
    left = total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * unit > most_repeats * sizes[i]]
        for i in full or free:
            targets[i] = most_repeats * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full] if full else []
    return targets


def _step(p: list[float], active: list[int], direction: list[float], rng: random.Random) -> None:
    """Move the active probabilities along ``direction`` or against it until one is settled; no expectation changes."""
    ahead = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(active, direction, strict=True) if d)
    back = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(active, direction, strict=True) if d)
    move = ahead if rng.random() * (ahead + back) < back else -back
    for i, d in zip(active, direction, strict=True):
        p[i] = min(1.0, max(0.0, p[i] + move * d))
        if p[i] < SURE or p[i] > 1 - SURE:
            p[i] = float(round(p[i]))


def _land(p: list[float], sizes: Sequence[float], undecided: list[int]) -> None:
    """Take the subset of the undecided whose tokens, then count, come nearest to what is expected."""
    own = np.array([sizes[i] for i in undecided], dtype=float)
    chance = np.array([p[i] for i in undecided])
    subsets = (np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided))) & 1
    off = np.abs(subsets @ own - chance @ own)
    best = subsets[np.lexsort((np.abs(subsets.sum(axis=1) - chance.sum()), off))[0]]
    for i, taken in zip(undecided, best, strict=True):
        p[i] = float(taken)


def balance(p: list[float], sizes: Sequence[float], rng: random.Random, land: bool = False) -> list[float]:
    """Settle the probabilities ``p`` while the sums of ``p`` and of ``p * size`` stay as they are.

    At most two stay between 0 and 1.  ``land`` settles all: the last few
    are held back from the walk and decided together with what it leaves.
    """
    p = list(p)
    moving = [i for i, x in enumerate(p) if 0 < x < 1]
    held = moving[-LANDING:] if land else []
    active: list[int] = []
    for i in moving[: len(moving) - len(held)]:
        active.append(i)
        while len(active) == 3:
            a, b, c = (sizes[j] for j in active)
            direction = [c - b, a - c, b - a]  # changes neither the count nor the tokens
            _step(p, active, direction if any(direction) else [1.0, -1.0, 0.0], rng)
            active = [j for j in active if 0 < p[j] < 1]
    if land and active + held:
        _land(p, sizes, active + held)
    return p


def _settle(rows: DataFrame, seed: str, land: bool) -> DataFrame:
    """One round of balancing inside each (``place``, ``block``)."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key_a", "ascending"), ("key_b", "ascending")])
        rng = random.Random(f"{seed}/{group['place'][0]}/{group['block'][0]}")
        chances = balance(group["chance"].to_pylist(), group["size"].to_pylist(), rng, land)
        return group.set_column(group.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))

    return rows.groupBy("place", "block").applyInArrow(run, rows.schema)


def mix_sources(
    documents: DataFrame,
    weigh: Callable[[int], float],
    total_share: float = 1.0,
    most_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``source``, ``size`` (tokens, not null) and the
    columns ``key_a``, ``key_b`` that name a document (``content_key``).
    ``weigh(place)`` gives the weight of the source at that place in code
    point order, null last; all sources together get ``total_share`` of all
    tokens.  One row per source comes to the driver, as a mix has a
    weight for each.  Returns the columns of ``documents`` with
    ``source_size``, ``target`` (of the source) and ``repeats``, replacing
    columns of these names.  The result depends only on the rows and the
    seed; equal rows are decided one by one, and an empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    own = ("source_size", "target", "repeats", "source", "size", "key_a", "key_b")
    rows = documents.select(
        "source", F.col("size").cast("long").alias("size"), "key_a", "key_b",
        F.struct(F.lit(0).alias("row"), *[named(c) for c in documents.columns if c not in own]).alias("others"),
    )
    sums = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sums.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sums]
    targets = share_targets(sizes, [weigh(i) for i in range(len(sums))], total_share * sum(sizes), most_repeats)
    plan = spark.createDataFrame(
        [(r["source"], i, size, target, target / size if size else 0.0, r["n"] // BLOCK + 1)
         for i, (r, size, target) in enumerate(zip(sums, sizes, targets, strict=True))],
        "of string, place int, source_size long, target double, turns double, blocks long",
    )
    rows = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.floor(F.col("turns") + SURE)
    chance = F.greatest(F.lit(0.0), F.col("turns") - whole)
    block = F.pmod(F.xxhash64(F.lit(seed), "key_a", "key_b"), F.col("blocks"))
    rows = rows.select(
        "source", "size", "key_a", "key_b", "others", "source_size", "target", "place",
        whole.alias("whole"), F.when(chance > SURE, chance).otherwise(0.0).alias("chance"), block.alias("block"),
    )
    done, level = [], 0
    while True:
        most = max([r["n"] for r in sums], default=0) if level == 0 else (
            rows.groupBy("place").count().agg(F.max("count")).first()[0] or 0
        )
        last = most <= BLOCK
        spread = rows if level == 0 and not last else rows.withColumn(
            "block", F.lit(0).cast("long") if last else F.pmod(F.xxhash64(F.lit(level), "key_a", "key_b"), F.lit(most // BLOCK + 1))
        )
        settled = cut_lineage(_settle(spread, f"{seed}/{level}", last))
        if last:
            done.append(settled)
            break
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(settled.where(~open_))
        rows, level = settled.where(open_), level + 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    repeats = (F.col("whole") + F.round("chance")).cast("int")
    return result.select(
        "others.*", "source", "size", "key_a", "key_b", "source_size", "target", repeats.alias("repeats")
    ).drop("row")


def three_one_two(place: int) -> float:
    """Weights 3, 1, 2, repeating."""
    return (3.0, 1.0, 2.0)[place % 3]


def sized_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The columns that ``mix_sources`` needs, with the number of words as size, and the ``doc_id``."""
    return docs.select(
        named(doc_id).alias("doc_id"), named(source).alias("source"),
        F.regexp_count(whole_text(text), F.lit(WORD)).cast("long").alias("size"),
        *content_key(named(doc_id), named(text)),
    )


def take_mixed(docs: DataFrame, total_share: float, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with unchanged columns.

    Rows equal in id and text are one document to the mix and repeat alike.
    """
    units = sized_documents(docs).groupBy("source", "key_a", "key_b").agg(F.sum("size").alias("size"))
    taken = mix_sources(units, three_one_two, total_share, seed=seed).where("repeats > 0")
    taken = taken.select("source", "key_a", "key_b", "repeats").withColumnsRenamed(
        {"source": "mix_source", "key_a": "mix_a", "key_b": "mix_b", "repeats": "mix_repeats"}
    )
    key_a, key_b = content_key(named("doc_id"), named("text"))
    same = (key_a == F.col("mix_a")) & (key_b == F.col("mix_b")) & named("source").eqNullSafe(F.col("mix_source"))
    again = F.explode(F.sequence(F.lit(1), F.col("mix_repeats"))).alias("mix_turn")
    return docs.join(taken, same).select(*[named(c) for c in docs.columns], again).drop("mix_turn")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words the mix takes of every document: 150 % of all words, sources weighted 3, 1, 2 in turn."""
    docs = cut_lineage(sized_documents(read_table(spark, folder, "documents")))
    return mix_sources(docs, three_one_two, 1.5).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )
