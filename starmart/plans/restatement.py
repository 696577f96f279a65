"""Replacing loaded births: revised deliveries, and what a rebuild would change.

Both feeds are reduced to their natural cells first, so slices are replaced
and cubes compared among cells, not lines.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.audits import FEED_TO_CUBE_SQL, feed_cube
from starmart.plans.conform import FEED_CONFORM_SQL, accepted, conform_feed, spread
from starmart.plans.dashboard import PROFILE_CUBE_SQL, profile_cube_of
from starmart.plans.warehouse import default_target, read_written_star, reduce_to_grain, star_of_cells, write_dimension, write_fact
from starmart.session import cut_lineage
from starmart.sources.tables import Star, read_feed, read_star, read_table

SLICE = ["anio", "estado"]
CUBE_CELL = ["anio", "nombre_estado", "grupo_edad", "escolaridad", "estado_civil"]


def replace_slices(original: DataFrame, revised: DataFrame) -> DataFrame:
    """``original`` cells without the (year, state) slices that ``revised`` has, and all of ``revised``."""
    delivered_again = revised.select(*SLICE).distinct()
    return original.join(delivered_again, SLICE, "left_anti").select(*revised.columns).unionByName(revised)


def restate(spark: SparkSession, original: DataFrame, revised: DataFrame, catalog: DataFrame, target: str) -> DataFrame:
    """Write the star restated with a revised feed to ``target``; report births per state and year before and after.

    ``original`` and ``revised`` are raw feeds.  A year and state found in
    the revised one comes from it alone.  Restating again writes the same star.
    """
    before = cut_lineage(reduce_to_grain(accepted(conform_feed(original))))
    again = cut_lineage(reduce_to_grain(accepted(conform_feed(revised))))
    cells = replace_slices(before, again)
    star = star_of_cells(cells, cells, catalog)
    for name in ("dim_fecha", "dim_estado", "dim_madre", "dim_tipo_parto"):
        write_dimension(star.tables()[name], posixpath.join(target, name))
    write_fact(star.fact, posixpath.join(target, "fact_nacimientos"))

    stored = read_written_star(spark, target)
    births = lambda df, name: df.groupBy(*SLICE).agg(F.sum("total_nacimientos").alias(name))
    restated = stored.fact.join(stored.dim_estado, "estado_key").select(
        F.col("fecha_key").alias("anio"), F.col("nombre_estado").alias("estado"), "total_nacimientos"
    )
    source = again.select(*SLICE, F.lit("revisado").alias("fuente")).distinct()
    report = births(restated, "nacimientos_despues").join(births(before, "nacimientos_antes"), SLICE, "left").join(source, SLICE, "left")
    return report.select(
        "anio", F.col("estado").alias("nombre_estado"), F.coalesce("fuente", F.lit("original")).alias("fuente"),
        F.coalesce("nacimientos_antes", F.lit(0)).alias("nacimientos_antes"), "nacimientos_despues",
    )


def warehouse_restate_revised(spark: SparkSession, folder: str) -> DataFrame:
    """Restate ``folder``'s feed with its revised deliveries in the session's warehouse."""
    original, revised = (spread(read_table(spark, folder, name)) for name in ("birth_feed", "birth_feed_revised"))
    return restate(spark, original, revised, read_table(spark, folder, "state_catalog"), default_target(spark, "nacimientos_corregido"))


def compare_cubes(loaded: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Cells whose births differ between two cubes, or that only one of them has.

    Each side is summed to the cells first.  Both sides are then stacked and
    grouped once, so cells with null values meet as well.
    """
    no_births = F.lit(None).cast("bigint")
    births = F.coalesce("nacimientos", F.lit(0))
    one = loaded.select(*CUBE_CELL, births.alias("cargado"), no_births.alias("reconstruido"))
    other = rebuilt.select(*CUBE_CELL, no_births.alias("cargado"), births.alias("reconstruido"))
    both = one.unionByName(other).groupBy(*CUBE_CELL).agg(F.sum("cargado").alias("cargado"), F.sum("reconstruido").alias("reconstruido"))
    change = F.when(F.col("reconstruido").isNull(), "ausente").when(F.col("cargado").isNull(), "nuevo").otherwise("distinto")
    return both.where(~F.col("cargado").eqNullSafe(F.col("reconstruido"))).withColumn("cambio", change)


def reload_diff(star: Star, raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """What would change on the dashboard if a rebuild from the feed ``raw`` replaced ``star``."""
    return compare_cubes(profile_cube_of(star), feed_cube(conform_feed(raw), catalog))


def warehouse_reload_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard cells of ``folder``'s star that a rebuild from its feed would change."""
    return reload_diff(read_star(spark, folder), spread(read_feed(spark, folder)), read_table(spark, folder, "state_catalog"))


_ACCEPTED = "anio IS NOT NULL AND estado IS NOT NULL AND estado <> ''"
WAREHOUSE_RESTATE_REVISED_SQL = f"""
WITH o AS (SELECT anio, estado, SUM(total_nacimientos) AS n FROM ({FEED_CONFORM_SQL}) WHERE {_ACCEPTED} GROUP BY ALL),
r AS (SELECT anio, estado, SUM(total_nacimientos) AS n
      FROM ({FEED_CONFORM_SQL.replace('birth_feed', 'birth_feed_revised')}) WHERE {_ACCEPTED} GROUP BY ALL)
SELECT anio, estado AS nombre_estado, CASE WHEN r.n IS NULL THEN 'original' ELSE 'revisado' END AS fuente,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS nacimientos_antes, CAST(COALESCE(r.n, o.n) AS BIGINT) AS nacimientos_despues
FROM o FULL JOIN r USING (anio, estado)
"""

_CELL = ", ".join(CUBE_CELL)
WAREHOUSE_RELOAD_DIFF_SQL = f"""
WITH a AS (SELECT {_CELL}, SUM(COALESCE(nacimientos, 0)) AS n FROM ({PROFILE_CUBE_SQL}) GROUP BY ALL),
b AS (SELECT {_CELL}, SUM(COALESCE(nacimientos, 0)) AS n FROM ({FEED_TO_CUBE_SQL}) GROUP BY ALL)
SELECT {', '.join(f'COALESCE(a.{c}, b.{c}) AS {c}' for c in CUBE_CELL)},
       CAST(a.n AS BIGINT) AS cargado, CAST(b.n AS BIGINT) AS reconstruido,
       CASE WHEN b.n IS NULL THEN 'ausente' WHEN a.n IS NULL THEN 'nuevo' ELSE 'distinto' END AS cambio
FROM a FULL JOIN b ON {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in CUBE_CELL)}
WHERE a.n IS DISTINCT FROM b.n
"""
