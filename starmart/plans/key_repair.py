"""Repairing a star whose dimensions hold a natural key more than once.

A lookup by natural key is only safe while each natural key has one row.
The repair merges the repeated rows of each dimension into the one with the
smallest surrogate key, points the fact at it, and records every removed key
with its replacement, so that copies of the fact elsewhere can follow.

Only dimension rows are grouped.  The fact passes through joins against the
removed keys alone, which are few, and is not reshuffled for them.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.checks import any_null
from starmart.operators.keys import assert_unique
from starmart.plans.quality import NATURAL_KEYS
from starmart.plans.warehouse import default_target, read_written_star, write_dimension, write_fact
from starmart.session import cut_lineage
from starmart.sources.tables import Star, read_star

REPLACEMENTS = "key_replacements"


@dataclass(frozen=True)
class RepairedStar:
    """A star with one row per natural key, and the keys that went: table_name, removed_key, kept_key."""

    star: Star
    replacements: DataFrame


def merge_repeated_rows(dim: DataFrame, key: str, natural: list[str]) -> DataFrame:
    """One row per natural key: that with the smallest surrogate key.

    It keeps its values, except that a teen flag becomes false where the
    merged rows disagree.  Rows whose natural key has a null part name
    nothing that could be looked up, and stay as they are.
    """
    others = [c for c in dim.columns if c not in natural and c != key]
    # Nulls sort first in a struct, so rows without a surrogate key must not win.
    order = F.struct(F.col(key).isNull().alias("no_key"), key, *others)
    merged = dim.where(~any_null(natural)).groupBy(*natural).agg(
        F.min(order).alias("row"),
        *([F.bool_and("is_adolescente").alias("agreed")] if "is_adolescente" in dim.columns else []),
    )
    column = lambda c: F.col(c) if c in natural else F.col("agreed") if c == "is_adolescente" else F.col(f"row.{c}")
    one_each = merged.select(*[column(c).alias(c) for c in dim.columns])
    return one_each.unionByName(dim.where(any_null(natural)))


def replaced_keys(dim: DataFrame, merged: DataFrame, key: str, natural: list[str]) -> DataFrame:
    """``removed_key`` and ``kept_key`` of every surrogate key that ``merged`` no longer has."""
    kept = merged.where(~any_null(natural)).select(*natural, F.col(key).alias("kept_key"))
    pairs = dim.select(*natural, F.col(key).alias("removed_key")).join(kept, natural)
    return pairs.where("removed_key <> kept_key").select("removed_key", "kept_key").distinct()


def refuse_repeated_keys(star: Star) -> None:
    """Raise ValueError if a natural key of a dimension finds more than one row."""
    for name, (_, natural) in NATURAL_KEYS.items():
        assert_unique(star.tables()[name].where(~any_null(natural)), natural, name)


def repair_keys(star: Star) -> RepairedStar:
    """Merge rows that share a natural key, and give the fact the keys that stay.

    Fact rows keep their ids and counts, and rows that come to share all
    keys stay separate.  Null keys and keys of no dimension row are kept.
    """
    dims, replaced, fact = {}, {}, star.fact
    for name, (key, natural) in NATURAL_KEYS.items():
        dim = star.tables()[name]
        dims[name] = cut_lineage(merge_repeated_rows(dim, key, natural))
        replaced[name] = cut_lineage(replaced_keys(dim, dims[name], key, natural))
        fact = fact.join(replaced[name].withColumnRenamed("removed_key", key), key, "left")
        fact = fact.withColumn(key, F.coalesce("kept_key", key)).drop("kept_key")
    replacements = [df.select(F.lit(name).alias("table_name"), "removed_key", "kept_key") for name, df in replaced.items()]
    return RepairedStar(Star(fact=fact.select(*star.fact.columns), **dims), reduce(DataFrame.unionByName, replacements))


def write_repaired(spark: SparkSession, star: Star, target: str) -> Star:
    """Repair ``star`` into the folder ``target``, which must not hold its own tables; return it read back.

    Nothing is written while a natural key still finds several rows.  The
    replacements are written first: whatever stops the job later, they
    explain every key that a written table no longer has.
    """
    repaired = repair_keys(star)
    refuse_repeated_keys(repaired.star)
    write_dimension(repaired.replacements, posixpath.join(target, REPLACEMENTS))
    for name in NATURAL_KEYS:
        write_dimension(repaired.star.tables()[name], posixpath.join(target, name))
    write_fact(repaired.star.fact, posixpath.join(target, "fact_nacimientos"))
    return read_written_star(spark, target)


def dimension_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the star in ``folder`` into the session's warehouse; return its fact."""
    return write_repaired(spark, read_star(spark, folder), default_target(spark, "nacimientos_reparado")).fact


# The repaired fact: every key replaced by the smallest one of its natural key.
DIMENSION_KEY_REPAIR_SQL = "WITH " + ", ".join(
    f"""{name}_kept AS (SELECT {key} AS old_key, MIN({key}) OVER (PARTITION BY {', '.join(natural)}) AS kept_key
  FROM {name} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in natural)})"""
    for name, (key, natural) in NATURAL_KEYS.items()
) + " SELECT nacimiento_id, " + ", ".join(
    f"COALESCE({name}_kept.kept_key, f.{key}) AS {key}" for name, (key, _) in NATURAL_KEYS.items()
) + ", total_nacimientos FROM fact_nacimientos f " + " ".join(
    f"LEFT JOIN {name}_kept ON {name}_kept.old_key = f.{key}" for name, (key, _) in NATURAL_KEYS.items()
)
