"""Surrogate keys and natural-key lookups.

Consecutive keys never use a single-partition window over unbounded data:
past a checked row bound, rows are range-partitioned and sorted on the key
order, each row takes its position inside its partition, and a table of
per-partition counts (one row per partition, so its size is bounded by the
partition count, not the data) supplies each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import cut_lineage

# A dimension or lookup table is broadcast only below this many rows; past
# it the join falls back to Spark's own (sort-merge or shuffle-hash) plan.
BROADCAST_MAX_ROWS = 2_000_000


def _sort_col(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


# Up to this many rows, keys are numbered with one sorted window (one task);
# beyond it, by range partitions and per-partition offsets.
SINGLE_TASK_NUMBERING_ROWS = 1_000_000


def consecutive_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    single_task_rows: int = SINGLE_TASK_NUMBERING_ROWS,
) -> DataFrame:
    """Add ``name`` = 1..n (long) following ``order``, ascending, nulls first.

    ``order`` should be a total order over the rows for a deterministic
    result.  The input is checkpointed once.  When it has at most
    ``single_task_rows`` rows (a bounded count of the checkpointed data),
    a ``row_number`` over the sorted rows numbers them in one task, which
    is deterministic for a total order.  Larger inputs are
    range-partitioned and sorted, each row takes its position inside its
    partition, and a table of per-partition counts (one row per partition)
    gives each partition its starting offset; that numbered table is
    checkpointed so a lost executor cannot recompute it in another order.
    """
    sort_cols = [_sort_col(c) for c in order]
    base = cut_lineage(df)
    if fits_broadcast(base, single_task_rows):
        return base.withColumn(name, F.row_number().over(Window.orderBy(*sort_cols)).cast("long"))
    ranged = base.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    tagged = cut_lineage(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id()
        )
    )
    # monotonically_increasing_id() is (partition << 33) + position in partition.
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: the bound on this broadcast is the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + local + F.lit(1)).cast("long")
    )
    return numbered.drop("_part", "_pos", "_offset")


# Bounded-size answers for file-backed plans, keyed by the plan's semantic
# hash and its exact input files: a rewritten table has new file names, so
# a changed table is checked again.
_SIZE_CHECKS: dict[tuple, bool] = {}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1).

    The answer for a plan over files is remembered, so a dimension used by
    many reports is counted once rather than once per join.
    """
    files = tuple(sorted(df.inputFiles()))
    key = (df.semanticHash(), files, max_rows)
    if files and key in _SIZE_CHECKS:
        return _SIZE_CHECKS[key]
    fits = df.limit(max_rows + 1).count() <= max_rows
    if files:
        _SIZE_CHECKS[key] = fits
    return fits


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if its row count is within ``max_rows``.

    Beyond the bound the frame is returned unmarked, and Spark plans a
    shuffled join (with AQE free to re-plan it at run time).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise ValueError if any ``keys`` value occurs on more than one row."""
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if dupes:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in dupes)
        raise ValueError(f"{what}: natural key {list(keys)} repeats, e.g. {shown}")


def first_key_per(dim: DataFrame, on: Sequence[str], key: str) -> DataFrame:
    """One row per ``on`` value with the smallest ``key`` of the rows holding it."""
    return dim.where(F.col(key).isNotNull()).groupBy(*on).agg(F.min(key).alias(key))


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    key: str,
    *,
    first: bool = True,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join ``key`` from ``dim`` on the natural key ``on``.

    With ``first`` (the default) a natural key held by several dimension
    rows resolves to the smallest key; otherwise such a key raises.  No
    match, or a NULL part, leaves the key NULL.
    """
    if first:
        side = first_key_per(dim, on, key)
    else:
        assert_unique(dim, on, "lookup dimension")
        side = dim.select(*on, key)
    return df.join(small_side(side, max_rows), list(on), "left")
