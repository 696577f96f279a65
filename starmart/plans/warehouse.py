"""Building the births star from the conformed feed.

Plan at scale:

1. Conform every raw line (narrow) and drop re-ingested copies: one shuffle
   on (lote_id, fila) carrying typed values.
2. Reduce the lines to their natural-attribute grain in the same stage
   (partial aggregation), so the second shuffle carries one row per grain
   cell per task.  The reduced feed is bounded by the product of the
   attribute domains, not by the number of lines, and is checkpointed.
3. Dimensions and the fact are derived from the reduced feed; all joins
   there are against dimension-sized tables, broadcast behind a row-count
   check.
4. Rejected lines are found by a second, column-pruned scan (five of the
   fourteen feed columns) so the big conformed feed is never cached.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.functions.text import strip_ws
from starmart.operators.checks import Check, any_null, check_report, count_where
from starmart.operators.keys import consecutive_ids, first_key_per, small_side
from starmart.plans.conform import (
    FEED_CONFORM_SQL,
    accepted,
    conform_feed,
    count_value,
    decade_label,
    education_level_of_label,
    enrich_state,
    period_label,
    rejected,
    spread,
    year_value,
)
from starmart.session import cut_lineage, in_one_file, warehouse_root
from starmart.sources.tables import FACT_SCHEMA, TABLE_SCHEMAS, Star, read_feed, read_star, read_table

FACT_KEYS = ["fecha_key", "estado_key", "madre_key", "tipo_parto_key"]
MOTHER_NATURAL_KEY = ["grupo_edad", "escolaridad", "estado_civil"]
DELIVERY_NATURAL_KEY = ["tipo_parto", "institucion", "lugar_parto"]
GRAIN = [
    "anio", "estado", "grupo_edad", "is_adolescente", "escolaridad", "nivel_escolar",
    "estado_civil", "tipo_parto", "institucion", "lugar_parto",
]


def reduce_to_grain(conformed: DataFrame) -> DataFrame:
    """Sum conformed lines over all their natural attributes.

    ``total_nacimientos`` is the sum of the lines' counts and ``lineas``
    their number.  Every dimension and the fact can be built from this
    table, which is far smaller than the feed.
    """
    return conformed.groupBy(*GRAIN).agg(
        F.sum("total_nacimientos").alias("total_nacimientos"),
        F.count(F.lit(1)).alias("lineas"),
    )


# Grain of the declared fact: the delivery type alone, plus the teen flag the
# mother dimension needs.
TYPE_GRAIN = ["anio", "estado", "grupo_edad", "is_adolescente", "escolaridad", "estado_civil", "tipo_parto"]


@dataclass(frozen=True)
class ReducedFeed:
    """The conformed feed reduced in one pass to what a declared-grain load needs.

    ``cells`` holds one row per ``TYPE_GRAIN`` value with summed births;
    ``deliveries`` one row per distinct (type, institution, place).
    """

    cells: DataFrame
    deliveries: DataFrame


def reduce_for_load(conformed: DataFrame) -> ReducedFeed:
    """One pass, two grouping sets: the fact-grain cells and the delivery triples.

    The education level is left out of the grouping (it follows from the
    label) and re-derived afterwards.  The combined result is bounded by
    the attribute domains and is checkpointed once.
    """
    cols = TYPE_GRAIN + ["institucion", "lugar_parto"]
    reduced = cut_lineage(
        conformed.groupingSets([TYPE_GRAIN, DELIVERY_NATURAL_KEY], *cols).agg(
            F.sum("total_nacimientos").alias("total_nacimientos"),
            F.count(F.lit(1)).alias("lineas"),
            F.grouping("institucion").alias("_cells"),
        )
    )
    cells = reduced.where(F.col("_cells") == 1).select(
        *TYPE_GRAIN, education_level_of_label("escolaridad").alias("nivel_escolar"), "total_nacimientos", "lineas"
    )
    deliveries = reduced.where(F.col("_cells") == 0).select(*DELIVERY_NATURAL_KEY)
    return ReducedFeed(cells=cells, deliveries=deliveries)


# ------------------------------------------------------------------ dimensions

def build_dim_fecha(conformed: DataFrame) -> DataFrame:
    """Year dimension: one row per distinct non-null year; the key is the year."""
    years = conformed.select("anio").where(F.col("anio").isNotNull()).distinct()
    return years.select(
        F.col("anio").cast("int").alias("fecha_key"),
        F.col("anio").cast("int").alias("anio"),
        decade_label("anio").alias("decada"),
        period_label("anio", cat.LOAD_PERIODS).alias("periodo"),
    )


def build_dim_estado(conformed: DataFrame, catalog: DataFrame) -> DataFrame:
    """State dimension: distinct non-empty names, keyed in byte order, with geography."""
    names = (
        conformed.select(F.col("estado").alias("nombre_estado"))
        .where(F.col("nombre_estado").isNotNull() & (F.col("nombre_estado") != ""))
        .distinct()
    )
    keyed = consecutive_ids(enrich_state(names, catalog, "nombre_estado"), ["nombre_estado"], "estado_key")
    return keyed.select(
        F.col("estado_key").cast("int").alias("estado_key"),
        "clave_inegi", "nombre_estado", "abreviatura", "region", "zona",
    )


def build_dim_madre(conformed: DataFrame) -> DataFrame:
    """Mother-profile dimension: one row per (band, education, marital status).

    A profile whose lines disagree on the teen flag gets false.
    """
    profiles = conformed.groupBy(*MOTHER_NATURAL_KEY).agg(
        F.bool_and("is_adolescente").alias("is_adolescente"),
        F.min("nivel_escolar").alias("nivel_escolar"),
    )
    keyed = consecutive_ids(profiles, MOTHER_NATURAL_KEY, "madre_key")
    return keyed.select(
        F.col("madre_key").cast("int").alias("madre_key"),
        F.lit(None).cast("int").alias("edad_madre"),
        "grupo_edad", "is_adolescente", "escolaridad",
        F.col("nivel_escolar").cast("int").alias("nivel_escolar"),
        "estado_civil",
    )


def build_dim_tipo_parto(conformed: DataFrame) -> DataFrame:
    """Delivery dimension: one row per distinct (type, institution, place)."""
    triples = conformed.select(*DELIVERY_NATURAL_KEY).distinct()
    keyed = consecutive_ids(triples, DELIVERY_NATURAL_KEY, "tipo_parto_key")
    return keyed.select(
        F.col("tipo_parto_key").cast("int").alias("tipo_parto_key"), *DELIVERY_NATURAL_KEY
    )


# ------------------------------------------------------------------ fact

def resolve_keys(
    lines: DataFrame,
    dim_estado: DataFrame,
    dim_madre: DataFrame,
    dim_tipo_parto: DataFrame,
    delivery_grain: str = "type",
) -> DataFrame:
    """Attach the four surrogate keys to conformed lines (or grain cells).

    The year key is the year.  State and mother keys come from their
    natural keys; the delivery key comes from the type alone (its smallest
    key, the declared grain) or, with ``delivery_grain="full"``, from the
    whole (type, institution, place).  Where a dimension repeats a natural
    key the smallest key wins; no match leaves the key NULL.
    """
    states = first_key_per(dim_estado, ["nombre_estado"], "estado_key").withColumnRenamed(
        "nombre_estado", "estado"
    )
    mothers = first_key_per(dim_madre, MOTHER_NATURAL_KEY, "madre_key")
    on_delivery = ["tipo_parto"] if delivery_grain == "type" else DELIVERY_NATURAL_KEY
    deliveries = first_key_per(dim_tipo_parto, on_delivery, "tipo_parto_key")
    out = lines.withColumn("fecha_key", F.col("anio").cast("int"))
    out = out.join(small_side(states), ["estado"], "left")
    out = out.join(small_side(mothers), MOTHER_NATURAL_KEY, "left")
    return out.join(small_side(deliveries), on_delivery, "left")


def build_fact(
    grain: DataFrame,
    dim_estado: DataFrame,
    dim_madre: DataFrame,
    dim_tipo_parto: DataFrame,
    delivery_grain: str = "type",
) -> DataFrame:
    """Births fact: accepted lines summed per key tuple, numbered in key order.

    ``grain`` may be conformed lines or the reduced feed; both carry
    ``total_nacimientos``.  Zero and negative sums are kept.
    """
    keyed = resolve_keys(accepted(grain), dim_estado, dim_madre, dim_tipo_parto, delivery_grain)
    summed = keyed.groupBy(*FACT_KEYS).agg(F.sum("total_nacimientos").alias("total_nacimientos"))
    numbered = consecutive_ids(summed, FACT_KEYS, "nacimiento_id")
    return numbered.select(
        F.col("nacimiento_id").cast("long").alias("nacimiento_id"),
        *[F.col(k).cast("int").alias(k) for k in FACT_KEYS],
        F.col("total_nacimientos").cast("long").alias("total_nacimientos"),
    )


@dataclass(frozen=True)
class BuiltStar:
    """The tables of one load, before they are written."""

    star: Star
    rejects: DataFrame


def build_star(conformed: DataFrame, catalog: DataFrame, delivery_grain: str = "type") -> BuiltStar:
    """Dimensions, fact and rejected lines from a conformed feed.

    The feed is first reduced in one pass (grouping sets) to the fact's
    grain cells and the delivery triples; that small table is checkpointed,
    so the four dimensions and the fact do not each re-read the feed.
    """
    if delivery_grain == "type":
        reduced = reduce_for_load(conformed)
        grain, deliveries = reduced.cells, reduced.deliveries
    else:
        grain = cut_lineage(reduce_to_grain(conformed))
        deliveries = grain
    return BuiltStar(star=star_of_cells(grain, deliveries, catalog, delivery_grain), rejects=rejected(conformed))


def star_of_cells(grain: DataFrame, deliveries: DataFrame, catalog: DataFrame, delivery_grain: str = "type") -> Star:
    """The star of a feed already reduced to cells; ``deliveries`` has its delivery triples, repeated or not."""
    # Key numbering checkpoints its own input, so the dimensions are stable.
    dim_estado = build_dim_estado(grain, catalog)
    dim_madre = build_dim_madre(grain)
    dim_tipo_parto = build_dim_tipo_parto(deliveries)
    fact = build_fact(grain, dim_estado, dim_madre, dim_tipo_parto, delivery_grain)
    return Star(fact=fact, dim_fecha=build_dim_fecha(grain), dim_estado=dim_estado, dim_madre=dim_madre,
                dim_tipo_parto=dim_tipo_parto)


# ------------------------------------------------------------------ checks

def load_check_list(expected_states: int = cat.EXPECTED_STATES) -> list[Check]:
    """The checks a load must pass before it is written."""
    return [
        Check("null_keys", count_where(any_null(FACT_KEYS))),
        Check("negative_counts", count_where(F.col("total_nacimientos") < 0)),
        Check(
            "state_coverage",
            F.count_distinct("estado_key"),
            severity="warning",
            passes=lambda observed: observed >= expected_states,
        ),
    ]


# ------------------------------------------------------------------ writing

def write_dimension(df: DataFrame, path: str) -> None:
    """Replace a dimension table (idempotent full overwrite)."""
    helper_cols = [c for c in df.columns if c.startswith("_")]
    in_one_file(df.drop(*helper_cols)).write.mode("overwrite").parquet(path)


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the fact, partitioned by fecha_key.

    Static overwrite removes every partition of earlier writes, including
    years absent now.  Range partitioning on (fecha_key, estado_key) gives
    each year few, sorted files, which keeps row-group statistics useful
    for state and profile filters.
    """
    (
        fact.repartitionByRange(F.col("fecha_key"), F.col("estado_key"))
        .sortWithinPartitions("fecha_key", "estado_key", "madre_key", "tipo_parto_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("fecha_key")
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact back with its declared column order and types."""
    stored = spark.read.schema(FACT_SCHEMA).parquet(path)
    return stored.select(*[c.split()[0] for c in FACT_SCHEMA.split(", ")])


def default_target(spark: SparkSession, name: str = "nacimientos_dwh") -> str:
    """The warehouse folder for births tables under the session's table folder."""
    return posixpath.join(warehouse_root(spark), f"{name}.db")


class LoadCheckFailed(RuntimeError):
    """An error-severity load check failed; nothing was written.  ``report`` has every check."""

    def __init__(self, rows: list[dict], report: DataFrame):
        failed = [r["check_name"] for r in rows if r["severity"] == "error" and not r["passed"]]
        super().__init__(f"load checks failed: {failed}; nothing was written")
        self.report = report


def check_fact(fact: DataFrame, expected_states: int = cat.EXPECTED_STATES) -> DataFrame:
    """The check report of a built fact; raises ``LoadCheckFailed`` if an error check fails."""
    rows = [r.asDict() for r in check_report(fact, load_check_list(expected_states)).collect()]
    report = fact.sparkSession.createDataFrame(rows, "check_name string, observed bigint, severity string, passed boolean")
    if any(r["severity"] == "error" and not r["passed"] for r in rows):
        raise LoadCheckFailed(rows, report)
    return report


def write_star(star: Star, target: str) -> None:
    """Replace the five tables stored in the folder ``target``."""
    for name in STAR_TABLES:
        write = write_fact if name == "fact_nacimientos" else write_dimension
        write(star.tables()[name], posixpath.join(target, name))


def run_load(
    spark: SparkSession,
    raw: DataFrame,
    catalog: DataFrame,
    target: str,
    *,
    expected_states: int = cat.EXPECTED_STATES,
) -> DataFrame:
    """The whole load: conform, build, check, then write only if checks pass.

    Returns the check report.  Checks run on the built fact before any
    write; a failed error check leaves ``target`` untouched and raises
    ``LoadCheckFailed``, which carries the report.  A failed warning only
    reports.  Re-running on the same input rewrites identical tables.
    """
    conformed = conform_feed(spread(raw))
    built = build_star(conformed, catalog)
    fact = cut_lineage(built.star.fact)
    report = check_fact(fact, expected_states)
    write_star(replace(built.star, fact=fact), target)
    # Quarantine: a second feed scan that reads only the columns the
    # rejection rule needs; only rejected lines are de-duplicated.
    reject_scan = raw.select("lote_id", "fila", "anio", "estado", "total_nacimientos")
    rejects = rejected(conform_lines_subset(reject_scan)).distinct()
    rejects.write.mode("overwrite").parquet(posixpath.join(target, "feed_rejects"))
    return report


def conform_lines_subset(raw: DataFrame) -> DataFrame:
    """Conform only the columns the rejection rule reads."""
    return raw.select(
        F.col("lote_id").cast("bigint").alias("lote_id"),
        F.col("fila").cast("int").alias("fila"),
        year_value("anio").alias("anio"),
        strip_ws("estado").alias("estado"),
        count_value("total_nacimientos").alias("total_nacimientos"),
    )


def read_written_star(spark: SparkSession, target: str) -> Star:
    """The star a load wrote to ``target``."""
    return Star(
        fact=read_fact(spark, posixpath.join(target, "fact_nacimientos")),
        dim_fecha=spark.read.parquet(posixpath.join(target, "dim_fecha")),
        dim_estado=spark.read.parquet(posixpath.join(target, "dim_estado")),
        dim_madre=spark.read.parquet(posixpath.join(target, "dim_madre")),
        dim_tipo_parto=spark.read.parquet(posixpath.join(target, "dim_tipo_parto")),
    )


# ------------------------------------------------------------------ jobs over a folder

def _conformed(spark: SparkSession, folder: str) -> DataFrame:
    return conform_feed(spread(read_feed(spark, folder)))


def dim_year_build(spark: SparkSession, folder: str) -> DataFrame:
    """Year dimension built from the feed in ``folder``."""
    return build_dim_fecha(_conformed(spark, folder))


def dim_state_build(spark: SparkSession, folder: str) -> DataFrame:
    """State dimension built from the feed and state catalogue in ``folder``."""
    return build_dim_estado(_conformed(spark, folder), read_table(spark, folder, "state_catalog"))


def dim_mother_build(spark: SparkSession, folder: str) -> DataFrame:
    """Mother-profile dimension built from the feed in ``folder``."""
    return build_dim_madre(_conformed(spark, folder))


def dim_delivery_build(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery dimension built from the feed in ``folder``."""
    return build_dim_tipo_parto(_conformed(spark, folder))


def _fact_from_folder(spark: SparkSession, folder: str, delivery_grain: str) -> DataFrame:
    built = build_star(_conformed(spark, folder), read_table(spark, folder, "state_catalog"), delivery_grain)
    return built.star.fact


def fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Births fact at its declared grain (delivery type alone)."""
    return _fact_from_folder(spark, folder, "type")


def fact_build_full_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Births fact with the delivery key resolved on type, institution and place."""
    return _fact_from_folder(spark, folder, "full")


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed in ``folder`` into the session's warehouse; return the check report, also of a failed load."""
    try:
        return run_load(
            spark,
            read_feed(spark, folder),
            read_table(spark, folder, "state_catalog"),
            default_target(spark),
        )
    except LoadCheckFailed as failed:
        return failed.report


# ------------------------------------------------------------------ DuckDB statements
# Independent statements of the builds for DuckDB over views named as the
# tables; the tests compare the Spark builds with them.

DIM_YEAR_BUILD_SQL = f"""
SELECT DISTINCT anio AS fecha_key, anio,
       CAST(CAST(floor(anio / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decada,
       CASE WHEN anio <= 2014 THEN 'Primera mitad (2010-2014)' ELSE 'Segunda mitad (2015-2018)' END AS periodo
FROM ({FEED_CONFORM_SQL}) WHERE anio IS NOT NULL
"""

DIM_STATE_BUILD_SQL = f"""
WITH n AS (SELECT DISTINCT estado AS nombre_estado FROM ({FEED_CONFORM_SQL})
           WHERE estado IS NOT NULL AND estado <> '')
SELECT CAST(row_number() OVER (ORDER BY n.nombre_estado) AS INTEGER) AS estado_key,
       c.clave AS clave_inegi, n.nombre_estado, c.abreviatura,
       COALESCE(c.region, 'Centro') AS region, COALESCE(c.zona, 'centro') AS zona
FROM n LEFT JOIN state_catalog c ON c.nombre = n.nombre_estado
"""

DIM_MOTHER_BUILD_SQL = f"""
WITH p AS (
  SELECT grupo_edad, escolaridad, estado_civil, bool_and(is_adolescente) AS is_adolescente,
         min(nivel_escolar) AS nivel_escolar
  FROM ({FEED_CONFORM_SQL}) GROUP BY grupo_edad, escolaridad, estado_civil
)
SELECT CAST(row_number() OVER (ORDER BY grupo_edad, escolaridad, estado_civil) AS INTEGER) AS madre_key,
       CAST(NULL AS INTEGER) AS edad_madre, grupo_edad, is_adolescente, escolaridad,
       CAST(nivel_escolar AS INTEGER) AS nivel_escolar, estado_civil
FROM p
"""

DIM_DELIVERY_BUILD_SQL = f"""
WITH t AS (SELECT DISTINCT tipo_parto, institucion, lugar_parto FROM ({FEED_CONFORM_SQL}))
SELECT CAST(row_number() OVER (ORDER BY tipo_parto, institucion, lugar_parto) AS INTEGER) AS tipo_parto_key,
       tipo_parto, institucion, lugar_parto
FROM t
"""


def _fact_sql(full: bool) -> str:
    delivery_join = (
        "JOIN dd ON dd.tipo_parto = c.tipo_parto AND dd.institucion = c.institucion "
        "AND dd.lugar_parto = c.lugar_parto"
        if full
        else "JOIN (SELECT tipo_parto, min(tipo_parto_key) AS tipo_parto_key FROM dd GROUP BY tipo_parto) dd "
        "ON dd.tipo_parto = c.tipo_parto"
    )
    return f"""
WITH c AS ({FEED_CONFORM_SQL}),
de AS ({DIM_STATE_BUILD_SQL.replace(FEED_CONFORM_SQL, 'SELECT * FROM c')}),
dm AS ({DIM_MOTHER_BUILD_SQL.replace(FEED_CONFORM_SQL, 'SELECT * FROM c')}),
dd AS ({DIM_DELIVERY_BUILD_SQL.replace(FEED_CONFORM_SQL, 'SELECT * FROM c')}),
k AS (
  SELECT c.anio AS fecha_key, de.estado_key, dm.madre_key, dd.tipo_parto_key,
         SUM(c.total_nacimientos) AS total_nacimientos
  FROM c
  JOIN de ON de.nombre_estado = c.estado
  JOIN dm ON dm.grupo_edad = c.grupo_edad AND dm.escolaridad = c.escolaridad AND dm.estado_civil = c.estado_civil
  {delivery_join}
  WHERE c.anio IS NOT NULL AND c.estado IS NOT NULL AND c.estado <> ''
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY fecha_key, estado_key, madre_key, tipo_parto_key) AS BIGINT) AS nacimiento_id,
       fecha_key, estado_key, madre_key, tipo_parto_key, CAST(total_nacimientos AS BIGINT) AS total_nacimientos
FROM k
"""


FACT_BUILD_SQL = _fact_sql(full=False)
FACT_BUILD_FULL_GRAIN_SQL = _fact_sql(full=True)


# ------------------------------------------------------------------ resolving against a loaded star

def resolve_against_star(conformed: DataFrame, star: Star) -> DataFrame:
    """Conformed lines with the surrogate keys of an existing star (NULL where unresolved).

    Every lookup side is one row per natural key (the smallest key where a
    dimension repeats one), broadcast behind a size check, so the join
    cannot multiply lines.
    """
    years = first_key_per(star.dim_fecha, ["anio"], "fecha_key")
    states = first_key_per(star.dim_estado, ["nombre_estado"], "estado_key").withColumnRenamed(
        "nombre_estado", "estado"
    )
    mothers = first_key_per(star.dim_madre, MOTHER_NATURAL_KEY, "madre_key")
    deliveries = first_key_per(star.dim_tipo_parto, ["tipo_parto"], "tipo_parto_key")
    out = conformed.join(small_side(years), ["anio"], "left")
    out = out.join(small_side(states), ["estado"], "left")
    out = out.join(small_side(mothers), MOTHER_NATURAL_KEY, "left")
    out = out.join(small_side(deliveries), ["tipo_parto"], "left")
    return out.select("lote_id", "fila", *FACT_KEYS, "total_nacimientos")


def feed_key_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each conformed feed line resolved to the keys of the star stored in ``folder``."""
    return resolve_against_star(_conformed(spark, folder), read_star(spark, folder))


FEED_KEY_RESOLUTION_SQL = f"""
WITH c AS ({FEED_CONFORM_SQL})
SELECT c.lote_id, c.fila, d.fecha_key, e.estado_key, m.madre_key, t.tipo_parto_key, c.total_nacimientos
FROM c
LEFT JOIN (SELECT anio, min(fecha_key) AS fecha_key FROM dim_fecha WHERE fecha_key IS NOT NULL GROUP BY anio) d
  ON d.anio = c.anio
LEFT JOIN (SELECT nombre_estado, min(estado_key) AS estado_key FROM dim_estado WHERE estado_key IS NOT NULL GROUP BY nombre_estado) e
  ON e.nombre_estado = c.estado
LEFT JOIN (SELECT grupo_edad, escolaridad, estado_civil, min(madre_key) AS madre_key FROM dim_madre
           WHERE madre_key IS NOT NULL GROUP BY ALL) m
  ON m.grupo_edad = c.grupo_edad AND m.escolaridad = c.escolaridad AND m.estado_civil = c.estado_civil
LEFT JOIN (SELECT tipo_parto, min(tipo_parto_key) AS tipo_parto_key FROM dim_tipo_parto
           WHERE tipo_parto_key IS NOT NULL GROUP BY tipo_parto) t
  ON t.tipo_parto = c.tipo_parto
"""


# ------------------------------------------------------------------ storage and ad hoc SQL

def store_fact(spark: SparkSession, fact: DataFrame, target: str) -> DataFrame:
    """Replace the fact stored at ``target`` (partitioned by year); return it read back."""
    write_fact(fact, target)
    return read_fact(spark, target)


def fact_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store ``folder``'s fact in the session warehouse, partitioned by year, and read it back."""
    target = posixpath.join(default_target(spark), "fact_nacimientos")
    return store_fact(spark, read_table(spark, folder, "fact_nacimientos"), target)


def register_star(star: Star) -> None:
    """Expose the star's tables to SQL as temporary views named as the tables."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, star: Star, statement: str) -> DataFrame:
    """Run ad hoc SQL (CTEs included) over the star's tables."""
    register_star(star)
    return spark.sql(statement)


# A sample ad hoc statement: chained common table expressions computing each
# state's share of its region's births per year.
REGION_SHARE_BY_STATE_STATEMENT = """
WITH by_state AS (
  SELECT d.anio, e.region, e.nombre_estado, SUM(f.total_nacimientos) AS nacimientos
  FROM fact_nacimientos f
  JOIN dim_fecha d ON d.fecha_key = f.fecha_key
  JOIN dim_estado e ON e.estado_key = f.estado_key
  GROUP BY d.anio, e.region, e.nombre_estado
), by_region AS (
  SELECT anio, region, SUM(nacimientos) AS region_total FROM by_state GROUP BY anio, region
)
SELECT s.anio, s.region, s.nombre_estado, s.nacimientos, r.region_total,
       try_divide(CAST(s.nacimientos AS DOUBLE) * 100, r.region_total) AS pct_region
FROM by_state s JOIN by_region r ON r.anio = s.anio AND r.region = s.region
"""


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A chained-CTE statement over the star in ``folder`` registered as SQL views."""
    return run_sql(spark, read_star(spark, folder), REGION_SHARE_BY_STATE_STATEMENT)


# ------------------------------------------------------------------ catalog

STAR_TABLES = ["dim_fecha", "dim_estado", "dim_madre", "dim_tipo_parto", "fact_nacimientos"]


def register_warehouse(spark: SparkSession, target: str, database: str = "nacimientos_dwh") -> DataFrame:
    """Register the star tables stored under ``target`` in the session catalog.

    Creates ``database`` if needed and one external Parquet table per
    stored table.  A table registered before from the same folder is
    refreshed: it gets the partitions that the fact has now.  One of that
    name from another folder belongs to someone else and raises
    ``ValueError`` before anything is registered; other tables are left alone.
    Returns the database's table list.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    known = {name for name in STAR_TABLES if spark.catalog.tableExists(f"{database}.{name}")}
    for name in known:
        if not _stored_at(spark, f"{database}.{name}", posixpath.join(target, name)):
            raise ValueError(f"{database}.{name} is registered from another folder than {target}")
    for name in STAR_TABLES:
        if name not in known:
            spark.catalog.createTable(f"{database}.{name}", path=posixpath.join(target, name), source="parquet")
        if name == "fact_nacimientos":
            spark.sql(f"MSCK REPAIR TABLE {database}.{name} SYNC PARTITIONS")
        spark.catalog.refreshTable(f"{database}.{name}")
    return list_tables(spark, database)


def _stored_at(spark: SparkSession, table: str, path: str) -> bool:
    """Whether the catalog's ``table`` is the one in the folder ``path``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    path_of = lambda text: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(text).toUri().getPath()
    return path_of(described["data_type"]) == path_of(path)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Columns, rows and births of the star's tables in ``database``, asked in SQL by table name."""
    parts = []
    for name in STAR_TABLES:
        columns = ", ".join(f"'{c}'" for c in sorted(spark.table(f"{database}.{name}").columns))
        births = "sum(total_nacimientos)" if name == "fact_nacimientos" else "cast(null as bigint)"
        parts.append(f"SELECT '{name}' AS table_name, array({columns}) AS columnas, count(*) AS filas, {births} AS nacimientos FROM {database}.{name}")
    return spark.sql(" UNION ALL ".join(parts))


def load_and_register(spark: SparkSession, raw: DataFrame, catalog: DataFrame, database: str) -> DataFrame:
    """Load a feed into the folder of ``database``, register its tables there and describe them.

    If an error check fails, nothing is written or registered and no rows come back.
    """
    target = default_target(spark, database)
    try:
        run_load(spark, raw, catalog, target)
    except LoadCheckFailed:
        return spark.createDataFrame([], "table_name string, columnas array<string>, filas bigint, nacimientos bigint")
    register_warehouse(spark, target, database)
    return describe_tables(spark, database)


def warehouse_register_tables(spark: SparkSession, folder: str, database: str = "nacimientos_revisado") -> DataFrame:
    """Load ``folder``'s revised feed and register the star in the catalog database ``database``."""
    feed = read_table(spark, folder, "birth_feed_revised")
    return load_and_register(spark, feed, read_table(spark, folder, "state_catalog"), database)


def list_tables(spark: SparkSession, database: str = "nacimientos_dwh") -> DataFrame:
    """The tables registered in ``database``.

    ``SHOW TABLES IN`` also lists the session's temporary views, which
    belong to no database; they are left out.
    """
    shown = spark.sql(f"SHOW TABLES IN {database}")
    return shown.where(~F.col("isTemporary")).select("tableName", "isTemporary")


# The load's check report, computed over the built fact.
WAREHOUSE_BUILD_SQL = f"""
WITH f AS ({FACT_BUILD_SQL})
SELECT 'null_keys' AS check_name,
       CAST(COUNT(*) FILTER (WHERE fecha_key IS NULL OR estado_key IS NULL OR madre_key IS NULL
                             OR tipo_parto_key IS NULL) AS BIGINT) AS observed,
       'error' AS severity,
       COUNT(*) FILTER (WHERE fecha_key IS NULL OR estado_key IS NULL OR madre_key IS NULL
                        OR tipo_parto_key IS NULL) = 0 AS passed
FROM f
UNION ALL
SELECT 'negative_counts', CAST(COUNT(*) FILTER (WHERE total_nacimientos < 0) AS BIGINT), 'error',
       COUNT(*) FILTER (WHERE total_nacimientos < 0) = 0
FROM f
UNION ALL
SELECT 'state_coverage', CAST(COUNT(DISTINCT estado_key) AS BIGINT), 'warning', COUNT(DISTINCT estado_key) >= 32
FROM f
"""

# The sample ad hoc statement, written for DuckDB.
REGION_SHARE_BY_STATE_SQL = """
WITH by_state AS (
  SELECT d.anio, e.region, e.nombre_estado, SUM(f.total_nacimientos) AS nacimientos
  FROM fact_nacimientos f
  JOIN dim_fecha d ON d.fecha_key = f.fecha_key
  JOIN dim_estado e ON e.estado_key = f.estado_key
  GROUP BY d.anio, e.region, e.nombre_estado
), by_region AS (
  SELECT anio, region, SUM(nacimientos) AS region_total FROM by_state GROUP BY anio, region
)
SELECT s.anio, s.region, s.nombre_estado, CAST(s.nacimientos AS BIGINT) AS nacimientos,
       CAST(r.region_total AS BIGINT) AS region_total,
       CASE WHEN r.region_total = 0 OR r.region_total IS NULL THEN NULL
            ELSE CAST(s.nacimientos AS DOUBLE) * 100 / CAST(r.region_total AS DOUBLE) END AS pct_region
FROM by_state s JOIN by_region r ON r.anio = s.anio AND r.region = s.region
"""

# What the registered tables hold: the builds over the revised feed, unless an error check fails.
_REVISED_FACT_SQL = FACT_BUILD_SQL.replace("birth_feed", "birth_feed_revised")
WAREHOUSE_REGISTER_TABLES_SQL = f"""
WITH f AS ({_REVISED_FACT_SQL}),
t AS (
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {sorted(part.split()[0] for part in TABLE_SCHEMAS[name].split(', '))} AS columnas,
       (SELECT COUNT(*) FROM ({sql.replace('birth_feed', 'birth_feed_revised')})) AS filas, CAST(NULL AS BIGINT) AS nacimientos"""
    for name, sql in [("dim_fecha", DIM_YEAR_BUILD_SQL), ("dim_estado", DIM_STATE_BUILD_SQL),
                      ("dim_madre", DIM_MOTHER_BUILD_SQL), ("dim_tipo_parto", DIM_DELIVERY_BUILD_SQL)]
) + f"""
  UNION ALL SELECT 'fact_nacimientos', {sorted(part.split()[0] for part in FACT_SCHEMA.split(', '))}, COUNT(*), CAST(SUM(total_nacimientos) AS BIGINT) FROM f
)
SELECT * FROM t WHERE NOT EXISTS (
  SELECT 1 FROM f WHERE total_nacimientos < 0 OR fecha_key IS NULL OR estado_key IS NULL OR madre_key IS NULL OR tipo_parto_key IS NULL)
"""
