"""Calibrating loaded births to official totals.

Births of every state, age band, education label and marital status are scaled
until each state has its official total and each region the age and education
mix of its trend weights (iterative proportional fitting).  A region and year
is fitted on its own, in a task of its own; its table is bounded by the states of a region
and the categories of the weights, however many births were loaded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.plans.allocation import trend_weights_of
from starmart.plans.dashboard import profile_cube_of
from starmart.sources.tables import read_star, read_table

CELL = ["nombre_estado", "anio", "grupo_edad", "escolaridad", "estado_civil"]
MOST_ROUNDS = 10_000
TOLERANCE = 1e-11


def fit(start: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``start`` times one factor per category of each margin, so that every category has its sum.

    A margin is the category number of each cell and the sums wanted by
    category.  Raises ``ValueError`` if no factors can meet all sums.
    """
    cells = start.astype(float)
    for _ in range(MOST_ROUNDS):
        furthest = 0.0
        for category, wanted in margins:
            sums = np.bincount(category, cells, len(wanted))
            furthest = max(furthest, np.max(np.abs(sums - wanted) / np.maximum(wanted, 1)))
            cells *= np.divide(wanted, sums, out=np.zeros(len(wanted)), where=sums > 0)[category]
        if furthest <= TOLERANCE:
            return cells
    raise ValueError("totals and weights contradict each other: no births meet them all")


def _fit_region(group: pd.DataFrame) -> pd.DataFrame:
    state, states = pd.factorize(group["nombre_estado"])
    totals = group.groupby("nombre_estado")["total"].first().loc[states].to_numpy(float)
    margins = [(state, totals)]
    for column in ("grupo_edad", "escolaridad"):
        category, names = pd.factorize(group[column])
        share = group.groupby(column)[f"peso_{column}"].first().loc[names].to_numpy(float)
        margins.append((category, share * totals.sum()))
    return group.assign(nacimientos=fit(group["inicial"].to_numpy(), margins))[[*CELL[:2], "region", *CELL[2:], "inicial", "nacimientos"]]


def calibrate(cube: DataFrame, totals: DataFrame, weights: DataFrame, catalog: DataFrame) -> DataFrame:
    """``inicial`` and calibrated ``nacimientos`` of every combination of categories, per state and year with a total above 0.

    ``inicial`` is one more than the births of ``cube``, so that no combination is impossible.
    """
    geo = catalog.select(F.col("nombre").alias("nombre_estado"), F.col("region").alias("known"))
    official = totals.groupBy("nombre_estado", "anio").agg(F.sum("total").alias("total")).where("total > 0").join(geo, "nombre_estado", "left")
    official = official.select("nombre_estado", "anio", "total", F.coalesce("known", F.lit(cat.FALLBACK_REGION)).alias("region"))
    shares = trend_weights_of(weights.join(official.select("region", "anio").distinct(), "region"))
    of_set = lambda name, column: shares.where(F.col("weight_set") == name).groupBy("region", "anio", F.col("categoria").alias(column)).agg(
        F.sum("peso").alias(f"peso_{column}")
    )
    combined = official
    for name, column in (("edad", "grupo_edad"), ("escolaridad", "escolaridad"), ("estado_civil", "estado_civil")):
        combined = combined.join(of_set(name, column), ["region", "anio"])
    births = cube.groupBy(*CELL).agg(F.sum("nacimientos").alias("births"))
    start = combined.join(births, CELL, "left").withColumn("inicial", 1 + F.greatest(F.coalesce("births", F.lit(0)), F.lit(0)))
    schema = "nombre_estado string, anio int, region string, grupo_edad string, escolaridad string, estado_civil string, inicial bigint, nacimientos double"
    return start.drop("births").groupBy("region", "anio").applyInPandas(_fit_region, schema)


def cube_calibrated_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The cube of ``folder``'s star calibrated to its official totals and weights."""
    tables = [read_table(spark, folder, name) for name in ("alloc_totals", "alloc_weights", "state_catalog")]
    return calibrate(profile_cube_of(read_star(spark, folder)), *tables)
