"""Analytical reports over the loaded births star.

Every report follows the same plan: prune the fact to the columns it
needs, inner-join the few dimensions it uses (broadcast, size-checked),
aggregate with partial aggregation before the shuffle, and only then apply
windows.  Windows therefore run over aggregated rows (one per state, year
or region), never over the fact.  Shares are rounded exactly, half away
from zero, as a database rounds ``NUMERIC``.

Each report has a DuckDB statement of the same result, used by the tests
as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.functions.numbers import percent_half_up, safe_divide, scaled_half_up
from starmart.operators.star import star_join
from starmart.sources.tables import Star, read_star

T = "total_nacimientos"


def _teen_sums(joined: DataFrame, keys: list[str]) -> DataFrame:
    return joined.groupBy(*keys).agg(
        F.sum(T).alias("total"),
        F.sum(F.when(F.col("is_adolescente"), F.col(T))).alias("adolescentes"),
    )


def teen_shares(star: Star, by_year: bool) -> DataFrame:
    """Teen-birth totals and exact shares per state (and year)."""
    joined = star_join(star, ["dim_fecha", "dim_estado", "dim_madre"])
    keys = (["anio"] if by_year else []) + ["nombre_estado", "region"]
    sums = _teen_sums(joined, keys)
    return sums.withColumn("_share", safe_divide(F.col("adolescentes") * 100, "total")).withColumn(
        "pct_adolescente", percent_half_up("adolescentes", "total", 2)
    )


def teen_ranking_of(star: Star, year: int = 2018, k: int = 15) -> DataFrame:
    """States ranked by teen-birth share in ``year``; the top ``k`` rows.

    A state with no teen births has a NULL share and ranks first, as a
    database sorts NULLs first in descending order; ties share a rank.
    """
    one_year = Star(
        fact=star.fact, dim_fecha=star.dim_fecha.where(F.col("anio") == year),
        dim_estado=star.dim_estado, dim_madre=star.dim_madre, dim_tipo_parto=star.dim_tipo_parto,
    )
    shares = teen_shares(one_year, by_year=False)
    # One row per state: the global window runs over a state-sized table.
    ranked = shares.withColumn(
        "ranking", F.rank().over(Window.orderBy(F.col("_share").desc_nulls_first())).cast("int")
    )
    return (
        ranked.orderBy("ranking", "nombre_estado")
        .limit(k)
        .select("ranking", "nombre_estado", "region", "total", "adolescentes", "pct_adolescente")
    )


def teen_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 states by teen-birth share in 2018."""
    return teen_ranking_of(read_star(spark, folder))


TEEN_RANKING_SQL = """
WITH sums AS (
  SELECT e.nombre_estado, e.region,
         SUM(f.total_nacimientos) AS total,
         SUM(f.total_nacimientos) FILTER (WHERE m.is_adolescente) AS adolescentes
  FROM fact_nacimientos f
  JOIN dim_fecha d USING (fecha_key)
  JOIN dim_estado e USING (estado_key)
  JOIN dim_madre m USING (madre_key)
  WHERE d.anio = 2018
  GROUP BY e.nombre_estado, e.region
), ranked AS (
  SELECT *, RANK() OVER (ORDER BY CASE WHEN total = 0 THEN NULL
                                       ELSE adolescentes * 100.0 / total END DESC NULLS FIRST) AS ranking
  FROM sums
)
SELECT CAST(ranking AS INTEGER) AS ranking, nombre_estado, region,
       CAST(total AS BIGINT) AS total, CAST(adolescentes AS BIGINT) AS adolescentes,
       CASE WHEN total = 0 OR adolescentes IS NULL THEN NULL
            ELSE sign(adolescentes) * sign(total)
                 * ((2 * abs(adolescentes) * 10000 + abs(total)) // (2 * abs(total))) / 100.0
       END::DOUBLE AS pct_adolescente
FROM ranked
ORDER BY ranking, nombre_estado
LIMIT 15
"""


def teen_ranking_by_year_of(star: Star) -> DataFrame:
    """Every state ranked by teen-birth share within every year."""
    shares = teen_shares(star, by_year=True)
    w = Window.partitionBy("anio").orderBy(F.col("_share").desc_nulls_first())
    return shares.select(
        "anio", F.rank().over(w).cast("int").alias("ranking"), "nombre_estado", "region",
        "total", "adolescentes", "pct_adolescente",
    )


def teen_ranking_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Teen-birth share ranking of all states for every year."""
    return teen_ranking_by_year_of(read_star(spark, folder))


TEEN_RANKING_BY_YEAR_SQL = """
WITH sums AS (
  SELECT d.anio, e.nombre_estado, e.region,
         SUM(f.total_nacimientos) AS total,
         SUM(f.total_nacimientos) FILTER (WHERE m.is_adolescente) AS adolescentes
  FROM fact_nacimientos f
  JOIN dim_fecha d USING (fecha_key)
  JOIN dim_estado e USING (estado_key)
  JOIN dim_madre m USING (madre_key)
  GROUP BY d.anio, e.nombre_estado, e.region
)
SELECT anio,
       CAST(RANK() OVER (PARTITION BY anio ORDER BY CASE WHEN total = 0 THEN NULL
             ELSE adolescentes * 100.0 / total END DESC NULLS FIRST) AS INTEGER) AS ranking,
       nombre_estado, region, CAST(total AS BIGINT) AS total,
       CAST(adolescentes AS BIGINT) AS adolescentes,
       CASE WHEN total = 0 OR adolescentes IS NULL THEN NULL
            ELSE sign(adolescentes) * sign(total)
                 * ((2 * abs(adolescentes) * 10000 + abs(total)) // (2 * abs(total))) / 100.0
       END::DOUBLE AS pct_adolescente
FROM sums
"""


def education_trend_of(star: Star) -> DataFrame:
    """Births-weighted education level per region and year, with its yearly change.

    The previous value is the region's previous row in year order (which
    may skip a missing year) and is the rounded value, so the change is
    exact in thousandths.
    """
    joined = star_join(star, ["dim_fecha", "dim_estado", "dim_madre"])
    sums = joined.groupBy("anio", "region").agg(
        F.sum(F.col("nivel_escolar").cast("long") * F.col(T)).alias("_num"),
        F.sum(T).alias("_den"),
    )
    level = sums.withColumn("_milli", scaled_half_up("_num", "_den", 3))
    w = Window.partitionBy("region").orderBy("anio")
    prev = F.lag("_milli").over(w)
    return level.select(
        "anio", "region",
        (F.col("_milli").cast("double") / 1000).alias("nivel_escolar_ponderado"),
        (prev.cast("double") / 1000).alias("nivel_anio_anterior"),
        ((F.col("_milli") - prev).cast("double") / 1000).alias("delta_escolaridad"),
    ).orderBy("region", "anio")


def education_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean education level per region and year, with its change."""
    return education_trend_of(read_star(spark, folder))


EDUCATION_TREND_SQL = """
WITH sums AS (
  SELECT d.anio, e.region,
         SUM(m.nivel_escolar * f.total_nacimientos) AS num,
         SUM(f.total_nacimientos) AS den
  FROM fact_nacimientos f
  JOIN dim_fecha d USING (fecha_key)
  JOIN dim_estado e USING (estado_key)
  JOIN dim_madre m USING (madre_key)
  GROUP BY d.anio, e.region
), lvl AS (
  SELECT anio, region,
         CASE WHEN den = 0 OR den IS NULL OR num IS NULL THEN NULL
              ELSE sign(num) * sign(den) * ((2 * abs(num) * 1000 + abs(den)) // (2 * abs(den))) END AS milli
  FROM sums
)
SELECT anio, region,
       (milli / 1000.0)::DOUBLE AS nivel_escolar_ponderado,
       (LAG(milli) OVER (PARTITION BY region ORDER BY anio) / 1000.0)::DOUBLE AS nivel_anio_anterior,
       ((milli - LAG(milli) OVER (PARTITION BY region ORDER BY anio)) / 1000.0)::DOUBLE AS delta_escolaridad
FROM lvl
"""


def hierarchy_nodes_of(dim_estado: DataFrame) -> DataFrame:
    """Nodes of the country > region > state tree with level, parent and depth.

    Built as a union of three small projections of the state dimension.
    """
    spark = dim_estado.sparkSession
    root = spark.createDataFrame(
        [(0, cat.LEVEL_NAMES[0], cat.COUNTRY_ROOT, None)],
        "profundidad int, nivel string, nombre string, padre string",
    )
    regions = dim_estado.select("region").distinct().select(
        F.lit(1).alias("profundidad"), F.lit(cat.LEVEL_NAMES[1]).alias("nivel"),
        F.col("region").alias("nombre"), F.lit(cat.COUNTRY_ROOT).alias("padre"),
    )
    states = dim_estado.select(
        F.lit(2).alias("profundidad"), F.lit(cat.LEVEL_NAMES[2]).alias("nivel"),
        F.col("nombre_estado").alias("nombre"), F.col("region").alias("padre"),
    )
    return root.unionByName(regions).unionByName(states)


def hierarchy_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The geographic hierarchy's nodes from the state dimension in ``folder``."""
    return hierarchy_nodes_of(read_star(spark, folder).dim_estado)


HIERARCHY_NODES_SQL = """
SELECT 0 AS profundidad, 'pais' AS nivel, 'México' AS nombre, CAST(NULL AS VARCHAR) AS padre
UNION ALL
SELECT DISTINCT 1, 'region', region, 'México' FROM dim_estado
UNION ALL
SELECT 2, 'estado', nombre_estado, region FROM dim_estado
"""


def geo_hierarchy_of(star: Star, total_root: bool = False) -> DataFrame:
    """Births per node of the geographic tree.

    A node matches the state rows whose name or region equals its name.
    The fact is first reduced to one sum per state key, and the OR match is
    rewritten as an equi-join on the exploded (name, region) pair, so no
    nested-loop join is planned.  The root reports 0, or with
    ``total_root`` the sum over all fact rows whose state key is known.
    """
    dim = star.dim_estado
    by_state = star.fact.groupBy("estado_key").agg(F.sum(T).alias("_sum"))
    matches = dim.select(
        "estado_key",
        F.explode(F.array_distinct(F.array("nombre_estado", "region"))).alias("_match"),
    ).distinct()
    node_sums = (
        matches.join(by_state, "estado_key")
        .groupBy("_match")
        .agg(F.sum("_sum").alias("_total"))
        .withColumn("_root", F.lit(False))
    )
    if total_root:
        known = by_state.join(dim.select("estado_key").distinct(), "estado_key").agg(
            F.sum("_sum").alias("_total")
        )
        node_sums = node_sums.unionByName(
            known.select(F.lit(cat.COUNTRY_ROOT).alias("_match"), "_total", F.lit(True).alias("_root"))
        )
    nodes = hierarchy_nodes_of(dim)
    # The root only takes the national row; other nodes only take name matches.
    cond = (nodes["nombre"] == node_sums["_match"]) & (
        (nodes["profundidad"] == 0) == node_sums["_root"]
    )
    summed = nodes.join(node_sums, cond, "left")
    return summed.select(
        "profundidad", "nivel", "nombre", "padre",
        F.coalesce("_total", F.lit(0)).cast("long").alias("nacimientos_totales"),
    ).orderBy("profundidad", "nombre")


def geo_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Births over the country > region > state tree (root reported as 0)."""
    return geo_hierarchy_of(read_star(spark, folder))


def geo_hierarchy_rooted(spark: SparkSession, folder: str) -> DataFrame:
    """Births over the geographic tree with the national total at the root."""
    return geo_hierarchy_of(read_star(spark, folder), total_root=True)


GEO_HIERARCHY_SQL = """
WITH nodes AS (""" + HIERARCHY_NODES_SQL + """),
by_state AS (SELECT estado_key, SUM(total_nacimientos) AS s FROM fact_nacimientos GROUP BY estado_key),
matched AS (
  SELECT n.profundidad, n.nivel, n.nombre, n.padre, e.estado_key
  FROM nodes n JOIN dim_estado e ON n.nombre = e.nombre_estado OR n.nombre = e.region
  WHERE n.profundidad > 0
  GROUP BY ALL
)
SELECT n.profundidad, n.nivel, n.nombre, n.padre,
       CAST(CASE WHEN n.profundidad = 0 THEN 0 ELSE COALESCE(
         (SELECT SUM(b.s) FROM (SELECT DISTINCT m.estado_key FROM matched m
                                WHERE m.nombre = n.nombre AND m.nivel = n.nivel) k
          JOIN by_state b USING (estado_key)), 0) END AS BIGINT) AS nacimientos_totales
FROM nodes n
"""

GEO_HIERARCHY_ROOTED_SQL = """
WITH base AS (""" + GEO_HIERARCHY_SQL + """)
SELECT profundidad, nivel, nombre, padre,
       CASE WHEN profundidad = 0 THEN CAST(COALESCE((
         SELECT SUM(f.total_nacimientos) FROM fact_nacimientos f
         WHERE f.estado_key IN (SELECT estado_key FROM dim_estado)), 0) AS BIGINT)
       ELSE nacimientos_totales END AS nacimientos_totales
FROM base
"""


def age_mix_by_region_of(star: Star) -> DataFrame:
    """Each age band's share of its region's births, and its rank by births."""
    joined = star_join(star, ["dim_estado", "dim_madre"])
    sums = joined.groupBy("region", "grupo_edad").agg(F.sum(T).alias("nacimientos"))
    region_total = F.sum("nacimientos").over(Window.partitionBy("region"))
    w = Window.partitionBy("region").orderBy(F.col("nacimientos").desc_nulls_first())
    return sums.select(
        "region", "grupo_edad", "nacimientos",
        percent_half_up("nacimientos", region_total, 1).alias("pct_region"),
        F.rank().over(w).cast("int").alias("ranking_grupo"),
    ).orderBy("region", "ranking_grupo")


def age_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Age-band mix of births per region."""
    return age_mix_by_region_of(read_star(spark, folder))


AGE_MIX_BY_REGION_SQL = """
WITH sums AS (
  SELECT e.region, m.grupo_edad, SUM(f.total_nacimientos) AS nacimientos
  FROM fact_nacimientos f
  JOIN dim_estado e USING (estado_key)
  JOIN dim_madre m USING (madre_key)
  GROUP BY e.region, m.grupo_edad
), t AS (SELECT *, SUM(nacimientos) OVER (PARTITION BY region) AS rt FROM sums)
SELECT region, grupo_edad, CAST(nacimientos AS BIGINT) AS nacimientos,
       CASE WHEN rt = 0 OR rt IS NULL OR nacimientos IS NULL THEN NULL
            ELSE sign(nacimientos) * sign(rt) * ((2 * abs(nacimientos) * 1000 + abs(rt)) // (2 * abs(rt))) / 10.0
       END::DOUBLE AS pct_region,
       CAST(RANK() OVER (PARTITION BY region ORDER BY nacimientos DESC NULLS FIRST) AS INTEGER) AS ranking_grupo
FROM t
"""


def state_year_indicators_of(star: Star) -> DataFrame:
    """Per state and year: totals, teen, 20-24 and upper-secondary births, two shares.

    A conditional sum with no matching row is NULL, as in SQL.
    """
    joined = star_join(star, ["dim_fecha", "dim_estado", "dim_madre"])
    sums = joined.groupBy("anio", "nombre_estado", "zona").agg(
        F.sum(T).alias("total_nacimientos"),
        F.sum(F.when(F.col("is_adolescente"), F.col(T))).alias("nacimientos_adolescentes"),
        F.sum(F.when(F.col("grupo_edad") == "20-24", F.col(T))).alias("nacimientos_20_24"),
        F.sum(F.when(F.col("nivel_escolar") >= 3, F.col(T))).alias("madres_media_sup_o_mas"),
    )
    return sums.select(
        "*",
        percent_half_up("nacimientos_adolescentes", "total_nacimientos", 2).alias("pct_adolescente"),
        percent_half_up("madres_media_sup_o_mas", "total_nacimientos", 2).alias("pct_media_sup_o_mas"),
    ).orderBy(F.col("anio"), F.col("pct_adolescente").desc_nulls_first(), F.col("nombre_estado"))


def state_year_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Teen, 20-24 and education indicators per state and year."""
    return state_year_indicators_of(read_star(spark, folder))


STATE_YEAR_INDICATORS_SQL = """
WITH sums AS (
  SELECT d.anio, e.nombre_estado, e.zona,
         SUM(f.total_nacimientos) AS t,
         SUM(f.total_nacimientos) FILTER (WHERE m.is_adolescente) AS a,
         SUM(f.total_nacimientos) FILTER (WHERE m.grupo_edad = '20-24') AS b,
         SUM(f.total_nacimientos) FILTER (WHERE m.nivel_escolar >= 3) AS c
  FROM fact_nacimientos f
  JOIN dim_fecha d USING (fecha_key)
  JOIN dim_estado e USING (estado_key)
  JOIN dim_madre m USING (madre_key)
  GROUP BY d.anio, e.nombre_estado, e.zona
)
SELECT anio, nombre_estado, zona, CAST(t AS BIGINT) AS total_nacimientos,
       CAST(a AS BIGINT) AS nacimientos_adolescentes, CAST(b AS BIGINT) AS nacimientos_20_24,
       CAST(c AS BIGINT) AS madres_media_sup_o_mas,
       CASE WHEN t = 0 OR t IS NULL OR a IS NULL THEN NULL
            ELSE sign(a) * sign(t) * ((2 * abs(a) * 10000 + abs(t)) // (2 * abs(t))) / 100.0 END::DOUBLE AS pct_adolescente,
       CASE WHEN t = 0 OR t IS NULL OR c IS NULL THEN NULL
            ELSE sign(c) * sign(t) * ((2 * abs(c) * 10000 + abs(t)) // (2 * abs(t))) / 100.0 END::DOUBLE AS pct_media_sup_o_mas
FROM sums
"""


def yearly_totals_of(star: Star) -> DataFrame:
    """National births per year."""
    joined = star_join(star, ["dim_fecha"])
    return joined.groupBy("anio").agg(F.sum(T).alias("nacimientos")).orderBy("anio")


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """National births per year, as a sanity check of the load."""
    return yearly_totals_of(read_star(spark, folder))


YEARLY_TOTALS_SQL = """
SELECT d.anio, CAST(SUM(f.total_nacimientos) AS BIGINT) AS nacimientos
FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key)
GROUP BY d.anio
"""


def state_year_yoy_of(star: Star) -> DataFrame:
    """Births per state and year with the change from the state's previous year."""
    joined = star_join(star, ["dim_fecha", "dim_estado"])
    sums = joined.groupBy("nombre_estado", "anio").agg(F.sum(T).alias("nacimientos"))
    prev = F.lag("nacimientos").over(Window.partitionBy("nombre_estado").orderBy("anio"))
    with_prev = sums.withColumn("anterior", prev)
    return with_prev.select(
        "nombre_estado", "anio", "nacimientos", "anterior",
        (F.col("nacimientos") - F.col("anterior")).alias("delta"),
        percent_half_up(F.col("nacimientos") - F.col("anterior"), "anterior", 2).alias("pct_cambio"),
    )


def state_year_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change in births for every state."""
    return state_year_yoy_of(read_star(spark, folder))


STATE_YEAR_YOY_SQL = """
WITH sums AS (
  SELECT e.nombre_estado, d.anio, SUM(f.total_nacimientos) AS n
  FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_estado e USING (estado_key)
  GROUP BY e.nombre_estado, d.anio
), p AS (SELECT *, LAG(n) OVER (PARTITION BY nombre_estado ORDER BY anio) AS a FROM sums)
SELECT nombre_estado, anio, CAST(n AS BIGINT) AS nacimientos, CAST(a AS BIGINT) AS anterior,
       CAST(n - a AS BIGINT) AS delta,
       CASE WHEN a = 0 OR a IS NULL OR n IS NULL THEN NULL
            ELSE sign(n - a) * sign(a) * ((2 * abs(n - a) * 10000 + abs(a)) // (2 * abs(a))) / 100.0 END::DOUBLE AS pct_cambio
FROM p
"""


def top_states_per_year_of(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` states with most births per year; ties at the cut are kept."""
    joined = star_join(star, ["dim_fecha", "dim_estado"])
    sums = joined.groupBy("anio", "nombre_estado").agg(F.sum(T).alias("nacimientos")).where(
        F.col("nacimientos").isNotNull()
    )
    w = Window.partitionBy("anio").orderBy(F.col("nacimientos").desc())
    ranked = sums.withColumn("ranking", F.rank().over(w).cast("int"))
    return ranked.where(F.col("ranking") <= k).select("anio", "ranking", "nombre_estado", "nacimientos")


def top_states_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Top five states by births in each year, ties kept."""
    return top_states_per_year_of(read_star(spark, folder))


TOP_STATES_PER_YEAR_SQL = """
WITH sums AS (
  SELECT d.anio, e.nombre_estado, SUM(f.total_nacimientos) AS n
  FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_estado e USING (estado_key)
  GROUP BY d.anio, e.nombre_estado HAVING SUM(f.total_nacimientos) IS NOT NULL
), r AS (SELECT *, RANK() OVER (PARTITION BY anio ORDER BY n DESC) AS ranking FROM sums)
SELECT anio, CAST(ranking AS INTEGER) AS ranking, nombre_estado, CAST(n AS BIGINT) AS nacimientos
FROM r WHERE ranking <= 5
"""


def region_share_of_national_of(star: Star) -> DataFrame:
    """Each region's births and share of the national total per year."""
    joined = star_join(star, ["dim_fecha", "dim_estado"])
    sums = joined.groupBy("anio", "region").agg(F.sum(T).alias("nacimientos"))
    nacional = F.sum("nacimientos").over(Window.partitionBy("anio"))
    with_total = sums.withColumn("nacional", nacional)
    return with_total.select(
        "anio", "region", "nacimientos", "nacional",
        percent_half_up("nacimientos", "nacional", 2).alias("pct_nacional"),
    )


def region_share_of_national(spark: SparkSession, folder: str) -> DataFrame:
    """Regional births and share of the national total per year."""
    return region_share_of_national_of(read_star(spark, folder))


REGION_SHARE_OF_NATIONAL_SQL = """
WITH sums AS (
  SELECT d.anio, e.region, SUM(f.total_nacimientos) AS n
  FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_estado e USING (estado_key)
  GROUP BY d.anio, e.region
), t AS (SELECT *, SUM(n) OVER (PARTITION BY anio) AS nac FROM sums)
SELECT anio, region, CAST(n AS BIGINT) AS nacimientos, CAST(nac AS BIGINT) AS nacional,
       CASE WHEN nac = 0 OR nac IS NULL OR n IS NULL THEN NULL
            ELSE sign(n) * sign(nac) * ((2 * abs(n) * 10000 + abs(nac)) // (2 * abs(nac))) / 100.0 END::DOUBLE AS pct_nacional
FROM t
"""


def cesarean_share_by_institution_of(star: Star) -> DataFrame:
    """Share of caesarean births per institution and year (unrounded)."""
    joined = star_join(star, ["dim_fecha", "dim_tipo_parto"])
    sums = joined.groupBy("anio", "institucion").agg(
        F.sum(T).alias("total"),
        F.coalesce(F.sum(F.when(F.col("tipo_parto") == "Cesárea", F.col(T))), F.lit(0)).alias("cesareas"),
    )
    return sums.select(
        "anio", "institucion", "total", F.col("cesareas").cast("long").alias("cesareas"),
        safe_divide(F.col("cesareas") * 100, "total").alias("pct_cesarea"),
    )


def cesarean_share_by_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Caesarean share of births per health institution and year."""
    return cesarean_share_by_institution_of(read_star(spark, folder))


CESAREAN_SHARE_BY_INSTITUTION_SQL = """
SELECT d.anio, t.institucion, CAST(SUM(f.total_nacimientos) AS BIGINT) AS total,
       CAST(COALESCE(SUM(f.total_nacimientos) FILTER (WHERE t.tipo_parto = 'Cesárea'), 0) AS BIGINT) AS cesareas,
       CASE WHEN SUM(f.total_nacimientos) = 0 OR SUM(f.total_nacimientos) IS NULL THEN NULL
            ELSE CAST(COALESCE(SUM(f.total_nacimientos) FILTER (WHERE t.tipo_parto = 'Cesárea'), 0) * 100 AS DOUBLE)
                 / CAST(SUM(f.total_nacimientos) AS DOUBLE) END AS pct_cesarea
FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_tipo_parto t USING (tipo_parto_key)
GROUP BY d.anio, t.institucion
"""


def education_level_by_state_of(star: Star) -> DataFrame:
    """Births-weighted mean education level per state and year (unrounded)."""
    joined = star_join(star, ["dim_fecha", "dim_estado", "dim_madre"])
    sums = joined.groupBy("anio", "nombre_estado").agg(
        F.sum(T).alias("nacimientos"),
        F.sum(F.col("nivel_escolar").cast("long") * F.col(T)).alias("_num"),
    )
    return sums.select("anio", "nombre_estado", "nacimientos", safe_divide("_num", "nacimientos").alias("nivel_medio"))


def education_level_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean education level of mothers per state and year."""
    return education_level_by_state_of(read_star(spark, folder))


EDUCATION_LEVEL_BY_STATE_SQL = """
SELECT d.anio, e.nombre_estado, CAST(SUM(f.total_nacimientos) AS BIGINT) AS nacimientos,
       CASE WHEN SUM(f.total_nacimientos) = 0 OR SUM(f.total_nacimientos) IS NULL THEN NULL
            ELSE CAST(SUM(m.nivel_escolar * f.total_nacimientos) AS DOUBLE) / CAST(SUM(f.total_nacimientos) AS DOUBLE)
       END AS nivel_medio
FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_estado e USING (estado_key)
JOIN dim_madre m USING (madre_key)
GROUP BY d.anio, e.nombre_estado
"""


def births_trend_forecast_of(star: Star, base_year: int = 2010, forecast_year: int = 2019) -> DataFrame:
    """Least-squares line through each state's yearly births, and next year's value.

    Computed from five sums per state (n, Sx, Sy, Sxy, Sxx), so the fit is
    one aggregation over per-year totals, with no per-state Python.
    """
    joined = star_join(star, ["dim_fecha", "dim_estado"])
    points = joined.groupBy("nombre_estado", "anio").agg(F.sum(T).alias("y")).where(
        F.col("y").isNotNull()
    ).withColumn("x", (F.col("anio") - base_year).cast("double"))
    s = points.groupBy("nombre_estado").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"), F.sum(F.col("y").cast("double")).alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("n") >= 2, F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"), denom))
    intercept = F.when(F.col("n") >= 2, (F.col("sy") - slope * F.col("sx")) / F.col("n"))
    fitted = s.select("nombre_estado", F.col("n").cast("int").alias("anios"), slope.alias("pendiente"),
                      intercept.alias("intercepto"))
    return fitted.withColumn(
        f"pronostico_{forecast_year}",
        F.col("intercepto") + F.col("pendiente") * F.lit(float(forecast_year - base_year)),
    )


def births_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Linear trend of each state's yearly births and its 2019 forecast."""
    return births_trend_forecast_of(read_star(spark, folder))


BIRTHS_TREND_FORECAST_SQL = """
WITH pts AS (
  SELECT e.nombre_estado, CAST(d.anio - 2010 AS DOUBLE) AS x, CAST(SUM(f.total_nacimientos) AS DOUBLE) AS y
  FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_estado e USING (estado_key)
  GROUP BY e.nombre_estado, d.anio HAVING SUM(f.total_nacimientos) IS NOT NULL
), fit AS (
  SELECT nombre_estado, COUNT(*) AS n,
         CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, x) END AS b,
         CASE WHEN COUNT(*) >= 2 THEN regr_intercept(y, x) END AS a
  FROM pts GROUP BY nombre_estado
)
SELECT nombre_estado, CAST(n AS INTEGER) AS anios, b AS pendiente, a AS intercepto, a + b * 9 AS pronostico_2019
FROM fit
"""


def load_summary_of(star: Star) -> DataFrame:
    """Per year: births, distinct states and distinct mother profiles in the fact."""
    joined = star_join(star, ["dim_fecha"])
    return joined.groupBy("anio").agg(
        F.sum(T).alias("nacimientos_totales"),
        F.count_distinct("estado_key").alias("estados_cubiertos"),
        F.count_distinct("madre_key").alias("perfiles_madre"),
    ).orderBy("anio")


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-year summary of the loaded warehouse."""
    return load_summary_of(read_star(spark, folder))


LOAD_SUMMARY_SQL = """
SELECT d.anio, CAST(SUM(f.total_nacimientos) AS BIGINT) AS nacimientos_totales,
       CAST(COUNT(DISTINCT f.estado_key) AS BIGINT) AS estados_cubiertos,
       CAST(COUNT(DISTINCT f.madre_key) AS BIGINT) AS perfiles_madre
FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key)
GROUP BY d.anio
"""


def star_join_births_of(star: Star) -> DataFrame:
    """The fact denormalised with all four dimensions (inner joins)."""
    joined = star_join(star, ["dim_fecha", "dim_estado", "dim_madre", "dim_tipo_parto"])
    return joined.select(
        "nacimiento_id", "anio", "nombre_estado", "region", "zona", "grupo_edad", "is_adolescente",
        "escolaridad", "nivel_escolar", "estado_civil", "tipo_parto", "institucion", "lugar_parto", T,
    )


def star_join_births(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalised births: each fact row with its four dimensions."""
    return star_join_births_of(read_star(spark, folder))


STAR_JOIN_BIRTHS_SQL = """
SELECT f.nacimiento_id, d.anio, e.nombre_estado, e.region, e.zona, m.grupo_edad, m.is_adolescente,
       m.escolaridad, m.nivel_escolar, m.estado_civil, t.tipo_parto, t.institucion, t.lugar_parto,
       f.total_nacimientos
FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_estado e USING (estado_key)
JOIN dim_madre m USING (madre_key) JOIN dim_tipo_parto t USING (tipo_parto_key)
"""


def profile_coverage_by_year_of(star: Star) -> DataFrame:
    """Per year: standard mother profiles present with births, out of all possible.

    A standard profile is a known age band x education label x marital
    status (6 x 5 x 4 = 120); the possible count is the product of the
    vocabularies, not read from the data.
    """
    joined = star_join(star, ["dim_fecha", "dim_madre"])
    standard = (
        F.col("grupo_edad").isin(cat.AGE_BANDS)
        & F.col("escolaridad").isin(cat.EDUCATION_LEVELS)
        & F.col("estado_civil").isin(cat.MARITAL_STATUSES)
    )
    possible = len(cat.AGE_BANDS) * len(cat.EDUCATION_LEVELS) * len(cat.MARITAL_STATUSES)
    per_profile = joined.where(standard).groupBy("anio", "grupo_edad", "escolaridad", "estado_civil").agg(
        F.sum(T).alias("_n")
    ).where(F.col("_n") > 0)
    return per_profile.groupBy("anio").agg(F.count(F.lit(1)).cast("long").alias("perfiles")).select(
        "anio", "perfiles", F.lit(possible).cast("long").alias("posibles"),
        (F.col("perfiles") * 100.0 / F.lit(possible)).alias("pct_cobertura"),
    )


def profile_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the 120 standard mother profiles carry births in each year."""
    return profile_coverage_by_year_of(read_star(spark, folder))


PROFILE_COVERAGE_BY_YEAR_SQL = """
WITH p AS (
  SELECT d.anio, m.grupo_edad, m.escolaridad, m.estado_civil, SUM(f.total_nacimientos) AS n
  FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_madre m USING (madre_key)
  WHERE m.grupo_edad IN ('< 15', '15-19', '20-24', '25-29', '30-34', '35+')
    AND m.escolaridad IN ('Sin escolaridad', 'Primaria', 'Secundaria', 'Media superior', 'Superior')
    AND m.estado_civil IN ('Soltera', 'Casada', 'Unión libre', 'Otro')
  GROUP BY ALL HAVING SUM(f.total_nacimientos) > 0
)
SELECT anio, CAST(COUNT(*) AS BIGINT) AS perfiles, CAST(120 AS BIGINT) AS posibles,
       COUNT(*) * 100.0 / 120 AS pct_cobertura
FROM p GROUP BY anio
"""
