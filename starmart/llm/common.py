"""Small helpers the training-data operators share."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import cut_lineage

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def named(column: str) -> Column:
    """The column called exactly ``column``, whatever characters its name has."""
    return F.col("`" + column.replace("`", "``") + "`")


def whole_text(column: str = "text") -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(named(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hashed_grams(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words, in text order; of the whole sequence if it is shorter."""
    last = F.greatest(F.size(words) - n, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))


def content_key(*columns: Column) -> list[Column]:
    """Two hashes that together name a row by its values; never null."""
    return [F.xxhash64(F.lit(salt), *columns).alias(name) for salt, name in ((1, "key_a"), (2, "key_b"))]


def bounded_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """One row for each of the ``size`` values of ``key`` with the smallest hashes.

    The same rows on every run, and only hashes are sorted and sent around to find them.
    """
    hashes = df.select(F.xxhash64(key).alias("hash")).distinct().orderBy("hash").limit(size)
    last = hashes.agg(F.max("hash")).first()[0]
    chosen = df.withColumn("sample_hash", F.xxhash64(key)).where(F.col("sample_hash") <= F.lit(last))
    return chosen.dropDuplicates(["sample_hash"]).orderBy("sample_hash").drop("sample_hash")


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``node``, ``component`` of every node in ``links`` (columns ``a``, ``b``).

    A component is named by its smallest node.  Each round points every
    larger neighbour, and then every smaller one, at the smallest node
    around it (the alternating star method), so the number of rounds grows
    with the logarithm of the longest chain and no node's neighbours are ever gathered.  A
    round's links are written to the shared checkpoint folder: a lost
    executor repeats one round at most.  Links with a null end and links of
    a node to itself are ignored; no links give an empty result.
    """
    links = cut_lineage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b").distinct()
    )
    before = None
    for _ in range(most_rounds):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        )
        links = cut_lineage(small.select("link.*").where("a <> b").distinct())
        # Each node points at exactly one smaller node, which points at none, once the sum of ends stands still.
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components not settled after {most_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
