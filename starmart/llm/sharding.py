"""Reproducible shuffling of a table into equal shards.

Rows get gapless global numbers that depend only on their contents.  A
keyed Feistel network permutes the numbers; a number that lands beyond the
last row is permuted again until it falls inside (cycle walking), so the
result is a permutation of exactly the table's rows.  The permuted
position gives shard and slot, and can be computed, or inverted, for any
single row number without looking at the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import named, read_table

ROUNDS = 6
# Rows are numbered bucket by bucket; one count per bucket comes to the driver.
NUMBER_BUCKETS = 4096


def _half_bits(rows: int) -> int:
    return max(1, (max(rows - 1, 1).bit_length() + 1) // 2)


def _scramble(half: np.ndarray, key: int, mask: np.uint64) -> np.ndarray:
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) & mask


def _network(positions: np.ndarray, rows: int, seed: int, backwards: bool) -> np.ndarray:
    bits = _half_bits(rows)
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    keys = [(seed * 0x2545F491 + r * 0x632BE5AB) % (1 << 63) for r in range(ROUNDS)]
    left, right = positions >> shift, positions & mask
    for key in reversed(keys) if backwards else keys:
        if backwards:
            left, right = right ^ _scramble(left, key, mask), left
        else:
            left, right = right, left ^ _scramble(right, key, mask)
    return (left << shift) | right


def permute(numbers: np.ndarray, rows: int, seed: int, backwards: bool = False) -> np.ndarray:
    """Permuted position of each row number in 0..rows-1; ``backwards`` inverts it."""
    out = np.asarray(numbers).astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        out[outside] = _network(out[outside], rows, seed, backwards)
        outside &= out >= rows
    return out.astype(np.int64)


def number_rows(df: DataFrame, name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with gapless numbers from 0 in ``name``, and the number of rows.

    The order is a hash of the row's values, then the values themselves, so
    it is the same on every run and for any partitioning.  Equal rows are
    counted before the shuffle and numbered together: many copies of one
    row never meet in one sort.
    """
    row = F.struct(*[named(c) for c in df.columns if c != name])
    counted = df.select(row.alias("row")).groupBy("row").agg(F.count("*").alias("copies"))
    counted = counted.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(NUMBER_BUCKETS)))
    sizes = {r["bucket"]: r["n"] for r in counted.groupBy("bucket").agg(F.sum("copies").alias("n")).collect()}
    starts, total = [], 0
    for bucket in range(NUMBER_BUCKETS):
        starts.append(total)
        total += sizes.get(bucket, 0)
    before = F.sum("copies").over(
        Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("copies")
    first = F.element_at(F.lit(starts), F.col("bucket").cast("int") + 1) + before
    numbered = counted.withColumn("first", first).select(
        "row", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1)).alias(name)
    )
    return numbered.select("row.*", name), total


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``df`` with its ``shard`` (0..shards-1) and ``slot`` (gapless from 0).

    Shards differ by one row at most.  The result depends on the rows and
    the seed alone.  Nulls are values like any other; equal rows each get a
    place of their own; an empty table stays empty.  Input columns named
    ``shard``, ``slot`` or ``row_number`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered, rows = number_rows(df.drop("shard", "slot", "row_number"))

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, seed))

    placed = numbered.withColumn("position", position("row_number"))
    return placed.select(
        *[named(c) for c in numbered.columns],
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"position div {shards}").alias("slot"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards whose row counts differ by one at most."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )
