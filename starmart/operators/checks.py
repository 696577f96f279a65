"""Data-quality check reports.

A check is an aggregate over a table plus a pass rule.  All checks of a
report are computed in one aggregation pass (partial aggregates per task,
one tiny final merge) and then unpivoted into rows of
``(check_name, observed, severity, passed)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ["check_name", "observed", "severity", "passed"]


@dataclass(frozen=True)
class Check:
    name: str
    observed: Column
    severity: str = "error"
    passes: Callable[[Column], Column] = lambda observed: observed == 0


def check_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check, all computed in a single aggregation over ``df``."""
    aggregated = df.agg(
        *[F.coalesce(c.observed.cast("long"), F.lit(0).cast("long")).alias(f"_c{i}")
          for i, c in enumerate(checks)]
    )
    rows = [
        F.struct(
            F.lit(c.name).alias("check_name"),
            F.col(f"_c{i}").alias("observed"),
            F.lit(c.severity).alias("severity"),
            F.coalesce(c.passes(F.col(f"_c{i}")), F.lit(False)).alias("passed"),
        )
        for i, c in enumerate(checks)
    ]
    return aggregated.select(F.inline(F.array(*rows)))


def count_where(condition: Column) -> Column:
    """Aggregate: rows meeting ``condition`` (NULL conditions do not count)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
