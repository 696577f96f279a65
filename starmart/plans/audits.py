"""Audits of the landing feed: profiles, manifest reconciliation, late lines.

Profiles unpivot the feed's text columns with ``inline`` and aggregate
per (column, value) first: partial aggregation collapses repeated values
inside each task, so even a value held by a third of all lines sends one
partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.functions.text import strip_ws
from starmart.operators.keys import small_side
from starmart.plans.conform import (
    FEED_CONFORM_SQL,
    _strip_sql,
    accepted,
    conform_feed,
    count_value,
    enrich_state,
    rejection_reason,
    spread,
)
from starmart.plans.warehouse import MOTHER_NATURAL_KEY
from starmart.session import cut_lineage
from starmart.sources.tables import FEED_TEXT_COLUMNS, read_feed, read_table


def _stacked(raw: DataFrame, columns: list[str]) -> DataFrame:
    return raw.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("raw")) for c in columns]))
    )


def column_profile(raw: DataFrame, columns: list[str] = FEED_TEXT_COLUMNS) -> DataFrame:
    """Exact rows, nulls, blanks, distinct values and longest value per text column."""
    per_value = _stacked(raw, columns).groupBy("columna", "raw").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("columna").agg(
        F.sum("_n").cast("long").alias("filas"),
        F.coalesce(F.sum(F.when(F.col("raw").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulos"),
        F.coalesce(F.sum(F.when(strip_ws("raw") == "", F.col("_n"))), F.lit(0)).cast("long").alias("vacios"),
        F.count("raw").cast("long").alias("distintos"),
        F.max(F.char_length("raw")).cast("int").alias("max_largo"),
    )


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every raw feed column as stored, copies included."""
    return column_profile(read_feed(spark, folder))


FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS columna, CAST(COUNT(*) AS BIGINT) AS filas,
       CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulos,
       CAST(COUNT(*) FILTER (WHERE {_strip_sql(c)} = '') AS BIGINT) AS vacios,
       CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distintos, CAST(max(length({c})) AS INTEGER) AS max_largo
FROM birth_feed"""
    for c in FEED_TEXT_COLUMNS
)


def approx_profile(raw: DataFrame, columns: list[str] = FEED_TEXT_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """Rows, nulls and a HyperLogLog++ distinct estimate per column.

    The columns are unpivoted and grouped by column name, so each task
    keeps one sketch per column and the shuffle carries one partial sketch
    per (task, column), never the values themselves.  ``rsd`` 0.01 keeps
    the estimate well within 5% of the exact count.  (One aggregate with a
    sketch per column in a single row builds one very wide buffer, which
    is much slower to generate and run.)
    """
    return _stacked(raw, columns).groupBy("columna").agg(
        F.count(F.lit(1)).cast("long").alias("filas"),
        F.count_if(F.col("raw").isNull()).cast("long").alias("nulos"),
        F.approx_count_distinct("raw", rsd).cast("long").alias("distintos_aprox"),
    )


def approx_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap approximate profile of every raw feed column."""
    return approx_profile(read_feed(spark, folder))


def count_quantiles(conformed: DataFrame) -> DataFrame:
    """Per state: accepted lines with a positive count, and their p50 / p90.

    Lines are first counted per state and value, which partial aggregation
    does inside each task.  A line's births are at most those of its state and year,
    so few values are left to sort per state, however many lines it has.
    A quantile is the smallest value that enough lines don't exceed.
    """
    lines = accepted(conformed).where(F.col("total_nacimientos") > 0)
    values = lines.groupBy("estado", "total_nacimientos").agg(F.count(F.lit(1)).alias("_n"))
    state = Window.partitionBy("estado")
    up_to_here = state.orderBy("total_nacimientos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumns({"_rank": F.sum("_n").over(up_to_here), "_all": F.sum("_n").over(state)})
    at = lambda percent: F.min(F.when(F.col("_rank") * 100 >= F.col("_all") * percent, F.col("total_nacimientos"))).cast("long")
    return ranked.groupBy("estado").agg(F.sum("_n").cast("long").alias("lineas"), at(50).alias("p50"), at(90).alias("p90"))


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of births per line, per state."""
    return count_quantiles(conform_feed(read_feed(spark, folder)))


def late_registrations_of(conformed: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines whose occurrence year precedes their file's registration year."""
    files = batches.select("lote_id", "anio_registro")
    joined = conformed.join(small_side(files), "lote_id")
    late = joined.where(F.col("anio").isNotNull() & (F.col("anio") < F.col("anio_registro")))
    return late.groupBy("anio_registro", "anio").agg(
        F.count(F.lit(1)).cast("long").alias("lineas"),
        F.sum("total_nacimientos").cast("long").alias("nacimientos"),
    ).select(
        "anio_registro", "anio", (F.col("anio_registro") - F.col("anio")).cast("int").alias("anios_tarde"),
        "lineas", "nacimientos",
    )


def late_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Late registrations per registration year and occurrence year."""
    return late_registrations_of(conform_feed(read_feed(spark, folder)), read_table(spark, folder, "feed_batches"))


LATE_REGISTRATIONS_SQL = f"""
SELECT b.anio_registro, c.anio, CAST(b.anio_registro - c.anio AS INTEGER) AS anios_tarde,
       CAST(COUNT(*) AS BIGINT) AS lineas, CAST(SUM(c.total_nacimientos) AS BIGINT) AS nacimientos
FROM ({FEED_CONFORM_SQL}) c JOIN feed_batches b USING (lote_id)
WHERE c.anio IS NOT NULL AND c.anio < b.anio_registro
GROUP BY b.anio_registro, c.anio
"""


def manifest_audit(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Files with no lines, lines with no manifest entry, and files ingested twice.

    Lines are first reduced to one row per (lote_id, fila) with its number
    of copies, then to one row per file; only that file-level table meets
    the manifest (a full outer join of two file-sized tables).
    """
    per_line = raw.groupBy("lote_id", "fila").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(count_value("total_nacimientos")).alias("_n"),
    )
    per_file = per_line.groupBy("lote_id").agg(
        F.count(F.lit(1)).cast("long").alias("lineas"),
        F.max("_copies").cast("long").alias("ingestas"),
        F.sum("_n").cast("long").alias("nacimientos"),
    )
    listed = batches.select("lote_id", F.lit(True).alias("_listed"))
    both = per_file.join(listed, "lote_id", "full_outer")
    en_manifiesto = F.coalesce(F.col("_listed"), F.lit(False))
    lineas = F.coalesce(F.col("lineas"), F.lit(0).cast("long"))
    ingestas = F.coalesce(F.col("ingestas"), F.lit(0).cast("long"))
    estado = (
        F.when(~en_manifiesto, F.lit("sin_manifiesto"))
        .when(lineas == 0, F.lit("vacio"))
        .when(ingestas > 1, F.lit("duplicado"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "lote_id", en_manifiesto.alias("en_manifiesto"), lineas.alias("lineas"), ingestas.alias("ingestas"),
        F.coalesce(F.col("nacimientos"), F.lit(0).cast("long")).alias("nacimientos"), estado.alias("estado_lote"),
    )


def batch_manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation of delivered files against the manifest."""
    return manifest_audit(read_feed(spark, folder), read_table(spark, folder, "feed_batches"))


BATCH_MANIFEST_AUDIT_SQL = f"""
WITH per_line AS (
  SELECT lote_id, fila, COUNT(*) AS copies FROM birth_feed GROUP BY lote_id, fila
), c AS ({FEED_CONFORM_SQL}),
per_file AS (
  SELECT p.lote_id, COUNT(*) AS lineas, max(p.copies) AS ingestas, SUM(c.total_nacimientos) AS nac
  FROM per_line p JOIN c USING (lote_id, fila) GROUP BY p.lote_id
), ids AS (SELECT lote_id FROM per_file UNION SELECT lote_id FROM feed_batches)
SELECT i.lote_id, b.lote_id IS NOT NULL AS en_manifiesto,
       CAST(COALESCE(p.lineas, 0) AS BIGINT) AS lineas, CAST(COALESCE(p.ingestas, 0) AS BIGINT) AS ingestas,
       CAST(COALESCE(p.nac, 0) AS BIGINT) AS nacimientos,
       CASE WHEN b.lote_id IS NULL THEN 'sin_manifiesto' WHEN COALESCE(p.lineas, 0) = 0 THEN 'vacio'
            WHEN p.ingestas > 1 THEN 'duplicado' ELSE 'ok' END AS estado_lote
FROM ids i LEFT JOIN per_file p USING (lote_id) LEFT JOIN feed_batches b USING (lote_id)
"""


def load_reconcile(conformed: DataFrame) -> DataFrame:
    """Per year (NULL included): births in the feed, in the fact and rejected."""
    reason = rejection_reason()
    return conformed.groupBy("anio").agg(
        F.sum("total_nacimientos").cast("long").alias("en_feed"),
        F.coalesce(F.sum(F.when(reason.isNull(), F.col("total_nacimientos"))), F.lit(0)).cast("long").alias("en_fact"),
        F.coalesce(F.sum(F.when(reason.isNotNull(), F.col("total_nacimientos"))), F.lit(0)).cast("long").alias("rechazados"),
        F.count_if(reason.isNotNull()).cast("long").alias("lineas_rechazadas"),
    )


def feed_load_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Feed births reconciled with fact and rejected births, per year."""
    return load_reconcile(conform_feed(read_feed(spark, folder)))


FEED_LOAD_RECONCILE_SQL = f"""
WITH c AS ({FEED_CONFORM_SQL}),
r AS (SELECT *, anio IS NULL OR estado IS NULL OR estado = '' AS rej FROM c)
SELECT anio, CAST(SUM(total_nacimientos) AS BIGINT) AS en_feed,
       CAST(COALESCE(SUM(total_nacimientos) FILTER (WHERE NOT rej), 0) AS BIGINT) AS en_fact,
       CAST(COALESCE(SUM(total_nacimientos) FILTER (WHERE rej), 0) AS BIGINT) AS rechazados,
       CAST(COUNT(*) FILTER (WHERE rej) AS BIGINT) AS lineas_rechazadas
FROM r GROUP BY anio
"""


CUBE_GRAIN = ["anio", "estado", *MOTHER_NATURAL_KEY, "nivel_escolar", "is_adolescente"]


def feed_cube(conformed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The dashboard cube straight from the conformed feed, without surrogate keys.

    The feed is summed to the cube's attributes first, once for both uses below; profile
    teen flags come from all lines of the profile (false when they disagree), as in the mother
    dimension, and geography from the catalogue with its fallback.
    """
    grain = cut_lineage(conformed.groupBy(*CUBE_GRAIN).agg(F.sum("total_nacimientos").alias("total_nacimientos")))
    flags = grain.groupBy(*MOTHER_NATURAL_KEY).agg(F.bool_and("is_adolescente").alias("_flag"))
    ok = accepted(grain)
    named = enrich_state(ok.withColumnRenamed("estado", "nombre_estado"), catalog, "nombre_estado")
    with_flag = named.join(small_side(flags), MOTHER_NATURAL_KEY)
    return with_flag.groupBy(
        F.col("anio").cast("int").alias("anio"), "nombre_estado", "region", "zona", "grupo_edad",
        F.col("_flag").alias("is_adolescente"), "escolaridad", F.col("nivel_escolar").cast("int").alias("nivel_escolar"),
        "estado_civil",
    ).agg(F.sum("total_nacimientos").cast("long").alias("nacimientos"))


def feed_to_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard cube computed directly from the feed in ``folder``."""
    return feed_cube(conform_feed(read_feed(spark, folder)), read_table(spark, folder, "state_catalog"))


FEED_TO_CUBE_SQL = f"""
WITH c AS ({FEED_CONFORM_SQL}),
flags AS (SELECT grupo_edad, escolaridad, estado_civil, bool_and(is_adolescente) AS flag FROM c GROUP BY ALL)
SELECT c.anio, c.estado AS nombre_estado, COALESCE(s.region, 'Centro') AS region, COALESCE(s.zona, 'centro') AS zona,
       c.grupo_edad, f.flag AS is_adolescente, c.escolaridad, c.nivel_escolar, c.estado_civil,
       CAST(SUM(c.total_nacimientos) AS BIGINT) AS nacimientos
FROM c JOIN flags f USING (grupo_edad, escolaridad, estado_civil)
LEFT JOIN state_catalog s ON s.nombre = c.estado
WHERE c.anio IS NOT NULL AND c.estado IS NOT NULL AND c.estado <> ''
GROUP BY ALL
"""



def batch_quality_of(conformed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per delivered file: lines, rejected lines, off-catalogue states, non-standard education, births.

    One aggregation over the conformed lines grouped by file; the state
    catalogue is a small lookup table joined by broadcast.  Files are
    bounded in size, and partial aggregation keeps even a large file to
    one partial row per task.
    """
    names = catalog.select(F.col("nombre").alias("estado"), F.lit(True).alias("_known"))
    flagged = conformed.join(F.broadcast(names), "estado", "left")
    standard = F.col("escolaridad").isin(cat.EDUCATION_LEVELS)
    return flagged.groupBy("lote_id").agg(
        F.count(F.lit(1)).cast("long").alias("lineas"),
        F.count_if(rejection_reason().isNotNull()).cast("long").alias("rechazadas"),
        F.count_if(F.col("estado").isNotNull() & (F.col("estado") != "") & F.col("_known").isNull())
        .cast("long").alias("estados_fuera_catalogo"),
        F.count_if(~standard).cast("long").alias("escolaridad_no_estandar"),
        F.sum("total_nacimientos").cast("long").alias("nacimientos"),
    )


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality figures for every delivered file of the feed in ``folder``."""
    return batch_quality_of(conform_feed(spread(read_feed(spark, folder))), read_table(spark, folder, "state_catalog"))


BATCH_QUALITY_REPORT_SQL = f"""
WITH c AS ({FEED_CONFORM_SQL})
SELECT c.lote_id, CAST(COUNT(*) AS BIGINT) AS lineas,
       CAST(COUNT(*) FILTER (WHERE c.anio IS NULL OR c.estado IS NULL OR c.estado = '') AS BIGINT) AS rechazadas,
       CAST(COUNT(*) FILTER (WHERE c.estado IS NOT NULL AND c.estado <> '' AND s.nombre IS NULL) AS BIGINT)
         AS estados_fuera_catalogo,
       CAST(COUNT(*) FILTER (WHERE c.escolaridad NOT IN
         ('Sin escolaridad', 'Primaria', 'Secundaria', 'Media superior', 'Superior')) AS BIGINT) AS escolaridad_no_estandar,
       CAST(SUM(c.total_nacimientos) AS BIGINT) AS nacimientos
FROM c LEFT JOIN state_catalog s ON s.nombre = c.estado
GROUP BY c.lote_id
"""
