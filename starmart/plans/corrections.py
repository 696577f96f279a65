"""Lists that tell sending offices what to correct: missing states, negative counts, misspelt names."""

from __future__ import annotations

import posixpath
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.conform import FEED_CONFORM_SQL, accepted, conform_feed, conform_lines, spread
from starmart.plans.warehouse import default_target
from starmart.session import cut_lineage, replace_table
from starmart.sources.tables import read_feed, read_table

# One row of the built fact.
FACT_CELL = ["anio", "estado", "grupo_edad", "escolaridad", "estado_civil", "tipo_parto"]
SLICE = ["anio", "estado"]


def missing_states(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per loaded year, the catalogue's states without any line that enters the fact.

    Copies of a line can't make a state present that wasn't, so they are not
    removed.  The catalogue is a short fixed list: it travels as one array
    value, and each year keeps the entries it lacks.
    """
    present = accepted(conform_lines(raw)).groupBy("anio", "estado").agg(F.count("*").alias("lineas"))
    known = catalog.select(F.col("nombre").alias("estado"), F.lit(True).alias("is_known")).distinct()
    # Names outside the catalogue are left out of the set, which so stays as short as the catalogue.
    of_year = present.join(known, "estado", "left").groupBy("anio").agg(F.collect_set(F.when(F.col("is_known"), F.col("estado"))).alias("present"))
    entry = F.struct("clave", F.col("nombre").alias("nombre_estado"), "region")
    listed = of_year.withColumn("listed", catalog.agg(F.collect_list(entry)).scalar())
    return listed.select("anio", F.inline(F.filter("listed", lambda state: ~F.array_contains("present", state["nombre_estado"]))))


def states_missing_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """States without births in each year of ``folder``'s revised feed."""
    return missing_states(spread(read_table(spark, folder, "birth_feed_revised")), read_table(spark, folder, "state_catalog"))


def negative_lines(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines with a negative count in cells of the fact that sum to less than zero, with their file and office.

    These cells are what stops a load.  They are few, and so are lines with a
    negative count: only those are joined.
    """
    lines = accepted(conform_feed(raw))
    cells = lines.groupBy(*FACT_CELL).agg(F.sum("total_nacimientos").alias("total_celda")).where("total_celda < 0")
    found = lines.where("total_nacimientos < 0").join(cells, FACT_CELL)
    files = batches.select("lote_id", "archivo", "origen")
    return found.join(files, "lote_id", "left").select(
        "lote_id", "fila", "archivo", "origen", "anio", "estado", "total_nacimientos", "total_celda"
    )


def negative_cell_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of ``folder``'s feed behind its negative fact rows."""
    return negative_lines(spread(read_feed(spark, folder)), read_table(spark, folder, "feed_batches"))


def lines_above_totals(raw: DataFrame, totals: DataFrame) -> DataFrame:
    """Lines that claim more births than their state had that year by its official total.

    Lines whose state and year have no total can't be judged and are left
    out.  Copies are removed among the few lines found, not in the whole feed.
    """
    official = totals.where("total is not null").groupBy("anio", F.col("nombre_estado").alias("estado")).agg(F.sum("total").alias("total_estado"))
    found = accepted(conform_lines(raw)).join(official, SLICE).where("total_nacimientos > total_estado")
    return found.select("lote_id", "fila", *SLICE, "total_nacimientos", "total_estado").distinct()


def lines_above_state_total(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``folder``'s feed with more births than their whole state."""
    return lines_above_totals(spread(read_feed(spark, folder)), read_table(spark, folder, "alloc_totals"))


def plain_name(name: str) -> str:
    """A name without accents, case and outer white space, in whatever Unicode form it came."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return "".join(letters).lower().strip()


def match_states(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """``estado`` of ``names`` with the ``clave``, ``nombre_estado`` and ``region`` of the state that it spells.

    Names are compared by ``plain_name``.  One that fits no catalogue state,
    or several, gets nulls.  Spark has no function for canonical
    decomposition, so Python computes it, once for each distinct spelling.
    """
    plain = F.pandas_udf(lambda names: names.map(plain_name, na_action="ignore"), "string")
    states = catalog.select(plain("nombre").alias("plain"), F.struct("clave", F.col("nombre").alias("nombre_estado"), "region").alias("state"))
    single = states.groupBy("plain").agg(F.min("state").alias("state"), F.count("*").alias("n")).where("n = 1")
    return names.select("estado").distinct().withColumn("plain", plain("estado")).join(single, "plain", "left").select("estado", "state.*")


def respelled_births(raw: DataFrame, catalog: DataFrame, target: str) -> DataFrame:
    """Births per year and catalogue state under all its spellings, and under the exact one.

    Every spelling is written with its state to ``target``; names of no state have a null ``clave`` there.
    """
    totals = accepted(conform_feed(raw)).groupBy("anio", "estado").agg(F.sum("total_nacimientos").alias("births"), F.count("*").alias("lines"))
    totals = cut_lineage(totals)
    spellings = replace_table(match_states(totals, catalog), target)
    exact = F.col("estado") == F.col("nombre_estado")
    return totals.join(spellings.where("clave is not null"), "estado").groupBy("anio", "clave", "nombre_estado", "region").agg(
        F.sum("births").alias("nacimientos"),
        F.sum(F.when(exact, F.col("births")).otherwise(0)).alias("nacimientos_exactos"),
        F.sum(F.when(exact, 0).otherwise(F.col("lines"))).alias("lineas_recuperadas"),
    )


def state_births_respelled(spark: SparkSession, folder: str) -> DataFrame:
    """Births per state of ``folder``'s feed, whichever way the state's name is spelt."""
    target = posixpath.join(default_target(spark), "state_spellings")
    return respelled_births(spread(read_feed(spark, folder)), read_table(spark, folder, "state_catalog"), target)


_ACCEPTED = "anio IS NOT NULL AND estado IS NOT NULL AND estado <> ''"
STATES_MISSING_BY_YEAR_SQL = f"""
WITH c AS (SELECT DISTINCT anio, estado FROM ({FEED_CONFORM_SQL.replace('birth_feed', 'birth_feed_revised')}) WHERE {_ACCEPTED})
SELECT y.anio, s.clave, s.nombre AS nombre_estado, s.region
FROM (SELECT DISTINCT anio FROM c) y, state_catalog s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.anio = y.anio AND c.estado = s.nombre)
"""

NEGATIVE_CELL_LINES_SQL = f"""
WITH c AS (SELECT * FROM ({FEED_CONFORM_SQL}) WHERE {_ACCEPTED}),
w AS (SELECT *, SUM(total_nacimientos) OVER (PARTITION BY {', '.join(FACT_CELL)}) AS total_celda FROM c)
SELECT w.lote_id, fila, archivo, origen, anio, estado, total_nacimientos, CAST(total_celda AS BIGINT) AS total_celda
FROM w LEFT JOIN feed_batches b ON b.lote_id = w.lote_id WHERE total_celda < 0 AND total_nacimientos < 0
"""

STATE_BIRTHS_RESPELLED_SQL = f"""
WITH c AS (SELECT * FROM ({FEED_CONFORM_SQL}) WHERE {_ACCEPTED}),
s AS (SELECT *, trim(lower(strip_accents(nombre))) AS plain, COUNT(*) OVER (PARTITION BY trim(lower(strip_accents(nombre)))) AS n FROM state_catalog)
SELECT anio, clave, nombre AS nombre_estado, region, CAST(SUM(total_nacimientos) AS BIGINT) AS nacimientos,
       CAST(SUM(CASE WHEN estado = nombre THEN total_nacimientos ELSE 0 END) AS BIGINT) AS nacimientos_exactos,
       CAST(SUM(CASE WHEN estado = nombre THEN 0 ELSE 1 END) AS BIGINT) AS lineas_recuperadas
FROM c JOIN s ON s.plain = trim(lower(strip_accents(estado))) AND s.n = 1 GROUP BY ALL
"""

LINES_ABOVE_STATE_TOTAL_SQL = f"""
WITH t AS (SELECT anio, nombre_estado AS estado, SUM(total) AS total_estado FROM alloc_totals WHERE total IS NOT NULL GROUP BY ALL)
SELECT lote_id, fila, anio, estado, total_nacimientos, CAST(total_estado AS BIGINT) AS total_estado
FROM ({FEED_CONFORM_SQL}) JOIN t USING (anio, estado) WHERE estado <> '' AND total_nacimientos > total_estado
"""
