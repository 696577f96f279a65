"""The dashboard's data: profile cube, slicing, filter choices, KPIs and charts.

The cube is the fact summed over year, state geography and the whole
mother profile (delivery type left out).  It is bounded by the product of
the dimension sizes, so after one aggregation every chart works on a small
table; a refresh materialises the cube once and derives everything from it.
Shares here are unrounded doubles (the page formats them), except the
heat map's, which rounds half to even on the double as displayed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.functions.numbers import round_half_even, safe_divide
from starmart.operators.star import star_join
from starmart.plans.conform import period_label
from starmart.session import cut_lineage
from starmart.sources.tables import Star, read_star

CUBE_KEYS = [
    "anio", "nombre_estado", "region", "zona", "grupo_edad", "is_adolescente", "escolaridad",
    "nivel_escolar", "estado_civil",
]
N = "nacimientos"


def profile_cube_of(star: Star) -> DataFrame:
    """Births summed per year, state geography and mother profile."""
    joined = star_join(star, ["dim_fecha", "dim_estado", "dim_madre"])
    return joined.groupBy(*CUBE_KEYS).agg(F.sum("total_nacimientos").alias(N))


def profile_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard cube over the star in ``folder``."""
    return profile_cube_of(read_star(spark, folder))


PROFILE_CUBE_SQL = """
SELECT d.anio, e.nombre_estado, e.region, e.zona, m.grupo_edad, m.is_adolescente, m.escolaridad,
       m.nivel_escolar, m.estado_civil, CAST(SUM(f.total_nacimientos) AS BIGINT) AS nacimientos
FROM fact_nacimientos f JOIN dim_fecha d USING (fecha_key) JOIN dim_estado e USING (estado_key)
JOIN dim_madre m USING (madre_key)
GROUP BY ALL
"""


def slice_cube(
    cube: DataFrame,
    desde: int | None = None,
    hasta: int | None = None,
    region: str | None = cat.ALL_REGIONS,
    estados: Sequence[str] = (),
) -> DataFrame:
    """Cube rows within an inclusive year range, a region and a state list.

    Only active filters are added: no year bound means the cube's own
    range, region ``'Todas'`` (or None) means every region, and an empty
    state list means every state.  Rows are returned unchanged.
    """
    cond: Column = F.lit(True)
    if desde is not None:
        cond = cond & (F.col("anio") >= desde)
    if hasta is not None:
        cond = cond & (F.col("anio") <= hasta)
    if region is not None and region != cat.ALL_REGIONS:
        cond = cond & (F.col("region") == region)
    if estados:
        cond = cond & F.col("nombre_estado").isin(list(estados))
    return cube.where(cond)


def cube_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The cube under the dashboard's default filters (all years, regions and states)."""
    return slice_cube(profile_cube(spark, folder))


def filter_options_of(cube: DataFrame, region: str | None = cat.ALL_REGIONS, default_states: int = 5) -> DataFrame:
    """The dashboard's filter choices in display order, defaults flagged.

    Each facet is a distinct set bounded by a dimension (years, regions,
    states), so its position window runs over a dimension-sized table.
    """
    years = cube.select(F.lit("anio").alias("faceta"), F.col("anio").alias("_k")).distinct().select(
        "faceta", F.lpad(F.col("_k").cast("string"), 12, "0").alias("_sort"),
        F.col("_k").cast("string").alias("valor"), F.lit(True).alias("por_defecto"),
    )
    spark = cube.sparkSession
    todas = spark.createDataFrame(
        [("region", "", cat.ALL_REGIONS, True)], "faceta string, _sort string, valor string, por_defecto boolean"
    )
    regions = cube.select("region").distinct().select(
        F.lit("region").alias("faceta"), F.concat(F.lit("~"), F.col("region")).alias("_sort"),
        F.col("region").alias("valor"), F.lit(False).alias("por_defecto"),
    )
    states_src = cube if region in (None, cat.ALL_REGIONS) else cube.where(F.col("region") == region)
    states = states_src.select("nombre_estado").distinct().select(
        F.lit("estado").alias("faceta"), F.col("nombre_estado").alias("_sort"),
        F.col("nombre_estado").alias("valor"), F.lit(None).cast("boolean").alias("por_defecto"),
    )
    # Regions sort after 'Todas' by a prefix that orders before any text
    # only for the 'Todas' row (empty key).
    options = years.unionByName(todas).unionByName(regions).unionByName(states)
    pos = F.row_number().over(Window.partitionBy("faceta").orderBy("_sort")).cast("int")
    out = options.withColumn("posicion", pos)
    default = F.when(F.col("faceta") == "estado", F.col("posicion") <= default_states).otherwise(
        F.col("por_defecto")
    )
    return out.select("faceta", "posicion", "valor", default.alias("por_defecto"))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Filter choices (years, regions, states) for the cube in ``folder``."""
    return filter_options_of(profile_cube(spark, folder))


FILTER_OPTIONS_SQL = """
WITH cube AS (""" + PROFILE_CUBE_SQL + """)
SELECT 'anio' AS faceta, CAST(row_number() OVER (ORDER BY anio) AS INTEGER) AS posicion,
       CAST(anio AS VARCHAR) AS valor, true AS por_defecto
FROM (SELECT DISTINCT anio FROM cube)
UNION ALL
SELECT 'region', 1, 'Todas', true
UNION ALL
SELECT 'region', CAST(1 + row_number() OVER (ORDER BY region) AS INTEGER), region, false
FROM (SELECT DISTINCT region FROM cube)
UNION ALL
SELECT 'estado', CAST(row_number() OVER (ORDER BY nombre_estado) AS INTEGER), nombre_estado,
       row_number() OVER (ORDER BY nombre_estado) <= 5
FROM (SELECT DISTINCT nombre_estado FROM cube)
"""


def _n0() -> Column:
    return F.coalesce(F.col(N), F.lit(0)).cast("long")


def kpis_of(sliced: DataFrame) -> DataFrame:
    """Total births and the teen, upper-secondary-or-more and single-mother shares.

    One global aggregation; shares are 0 unless the total is positive.
    """
    sums = sliced.agg(
        F.coalesce(F.sum(_n0()), F.lit(0)).cast("long").alias("total_nac"),
        F.coalesce(F.sum(F.when(F.col("is_adolescente"), _n0())), F.lit(0)).alias("_adol"),
        F.coalesce(F.sum(F.when(F.col("nivel_escolar") >= 3, _n0())), F.lit(0)).alias("_media"),
        F.coalesce(F.sum(F.when(F.col("estado_civil") == "Soltera", _n0())), F.lit(0)).alias("_soltera"),
    )

    def share(c: str) -> Column:
        return F.when(F.col("total_nac") > 0, F.col(c).cast("double") * 100 / F.col("total_nac")).otherwise(
            F.lit(0.0)
        )

    return sums.select(
        "total_nac", share("_adol").alias("pct_adol"), share("_media").alias("pct_media_sup"),
        share("_soltera").alias("pct_soltera"),
    )


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for the unfiltered cube."""
    return kpis_of(slice_cube(profile_cube(spark, folder)))


DASHBOARD_KPIS_SQL = """
WITH cube AS (""" + PROFILE_CUBE_SQL + """),
s AS (
  SELECT COALESCE(SUM(COALESCE(nacimientos, 0)), 0) AS t,
         COALESCE(SUM(COALESCE(nacimientos, 0)) FILTER (WHERE is_adolescente), 0) AS a,
         COALESCE(SUM(COALESCE(nacimientos, 0)) FILTER (WHERE nivel_escolar >= 3), 0) AS m,
         COALESCE(SUM(COALESCE(nacimientos, 0)) FILTER (WHERE estado_civil = 'Soltera'), 0) AS so
  FROM cube
)
SELECT CAST(t AS BIGINT) AS total_nac,
       CASE WHEN t > 0 THEN CAST(a AS DOUBLE) * 100 / CAST(t AS DOUBLE) ELSE 0.0 END AS pct_adol,
       CASE WHEN t > 0 THEN CAST(m AS DOUBLE) * 100 / CAST(t AS DOUBLE) ELSE 0.0 END AS pct_media_sup,
       CASE WHEN t > 0 THEN CAST(so AS DOUBLE) * 100 / CAST(t AS DOUBLE) ELSE 0.0 END AS pct_soltera
FROM s
"""


def share_of_group(df: DataFrame, group: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Sum births per ``group + by`` and each cell's unrounded share of its group.

    The group total is a window sum over the aggregated cells, in place of
    a self-join; the window's partitions are the (small) groups.
    """
    sums = df.groupBy(*group, *by).agg(F.sum(_n0()).alias(N))
    total = F.sum(N).over(Window.partitionBy(*group))
    with_total = sums.withColumn("total", total.cast("long"))
    return with_total.withColumn("pct", safe_divide(F.col(N) * 100, "total"))


def age_share_by_year_of(sliced: DataFrame) -> DataFrame:
    """Each age band's share of the year's births, bands in their natural order."""
    shares = share_of_group(sliced, ["anio"], ["grupo_edad"])
    pos = F.array_position(F.array(*[F.lit(b) for b in cat.AGE_BANDS]), F.col("grupo_edad"))
    ordinal = F.when(pos > 0, pos).otherwise(F.lit(len(cat.AGE_BANDS) + 1))
    return shares.orderBy(F.col("anio"), ordinal, F.col("grupo_edad")).select(
        "anio", "grupo_edad", N, "total", "pct"
    )


def age_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Age-band shares of each year's births (age-evolution chart)."""
    return age_share_by_year_of(slice_cube(profile_cube(spark, folder)))


def _share_sql(group: str, by: str) -> str:
    return f"""
WITH cube AS ({PROFILE_CUBE_SQL}),
s AS (SELECT {group}, {by}, SUM(COALESCE(nacimientos, 0)) AS n FROM cube GROUP BY {group}, {by}),
t AS (SELECT *, SUM(n) OVER (PARTITION BY {group}) AS tot FROM s)
SELECT {group}, {by}, CAST(n AS BIGINT) AS nacimientos, CAST(tot AS BIGINT) AS total,
       CASE WHEN tot = 0 THEN NULL ELSE CAST(n * 100 AS DOUBLE) / CAST(tot AS DOUBLE) END AS pct
FROM t
"""


AGE_SHARE_BY_YEAR_SQL = _share_sql("anio", "grupo_edad")


def education_share_by_region_of(sliced: DataFrame) -> DataFrame:
    """Each education label's share of its region's births."""
    shares = share_of_group(sliced, ["region"], ["escolaridad", "nivel_escolar"])
    return shares.orderBy("region", "nivel_escolar", "escolaridad").select(
        "region", "escolaridad", "nivel_escolar", N, "total", "pct"
    )


def education_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Education mix of births per region (education-by-region chart)."""
    return education_share_by_region_of(slice_cube(profile_cube(spark, folder)))


EDUCATION_SHARE_BY_REGION_SQL = _share_sql("region", "escolaridad, nivel_escolar")


def teen_rate_by_state_year_of(sliced: DataFrame) -> DataFrame:
    """Teen-birth share per state and year, rounded half to even for display."""
    sums = sliced.groupBy("nombre_estado", "anio").agg(
        F.coalesce(F.sum(F.when(F.col("is_adolescente"), _n0())), F.lit(0)).cast("long").alias("adolescentes"),
        F.sum(_n0()).cast("long").alias("total"),
    )
    x = F.try_divide(F.col("adolescentes").cast("double"), F.col("total").cast("double")) * F.lit(100.0)
    pct = F.when(F.col("total") == 0, F.lit(None).cast("double")).otherwise(round_half_even(x, 2))
    return sums.select("nombre_estado", "anio", "adolescentes", "total", pct.alias("pct_adol"))


def teen_rate_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Teen-birth share per state and year (heat-map data)."""
    return teen_rate_by_state_year_of(slice_cube(profile_cube(spark, folder)))


TEEN_RATE_BY_STATE_YEAR_SQL = """
WITH cube AS (""" + PROFILE_CUBE_SQL + """),
s AS (
  SELECT nombre_estado, anio,
         COALESCE(SUM(COALESCE(nacimientos, 0)) FILTER (WHERE is_adolescente), 0) AS a,
         SUM(COALESCE(nacimientos, 0)) AS t
  FROM cube GROUP BY nombre_estado, anio
)
SELECT nombre_estado, anio, CAST(a AS BIGINT) AS adolescentes, CAST(t AS BIGINT) AS total,
       CASE WHEN t = 0 THEN NULL
            ELSE round_even(CAST(a AS DOUBLE) / CAST(t AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 END AS pct_adol
FROM s
"""


def teen_heatmap_of(rates: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """State-by-year matrix of teen shares, zero-filled, lowest mean first.

    The year columns are the years present (or ``years`` when given); only
    that distinct year list reaches the driver.  The row-position window
    runs over one row per state.
    """
    if years is None:
        years = sorted(r[0] for r in rates.select("anio").distinct().collect())
    names = [str(y) for y in years]
    wide = rates.groupBy("nombre_estado").pivot("anio", list(years)).agg(F.first("pct_adol"))
    wide = wide.select(
        "nombre_estado",
        *[F.coalesce(F.col(str(y)), F.lit(0.0)).cast("double").alias(str(y)) for y in years],
    )
    if names:
        mean = sum((F.col(n) for n in names[1:]), F.col(names[0])) / F.lit(float(len(names)))
    else:
        mean = F.lit(0.0)
    pos = F.row_number().over(Window.orderBy(mean, F.col("nombre_estado"))).cast("int")
    return wide.select("nombre_estado", pos.alias("posicion"), *[F.col(n) for n in names])


def teen_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """The teen-share heat map over the unfiltered cube."""
    return teen_heatmap_of(teen_rate_by_state_year(spark, folder))


def marital_share_by_period_of(sliced: DataFrame) -> DataFrame:
    """Each marital status's share of births per region and half-period."""
    with_period = sliced.withColumn("periodo", period_label("anio", cat.DASHBOARD_PERIODS))
    shares = share_of_group(with_period, ["region", "periodo"], ["estado_civil"])
    return shares.select("region", "periodo", "estado_civil", N, "total", "pct")


def marital_share_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Marital-status mix per region and half-period (period comparison chart)."""
    return marital_share_by_period_of(slice_cube(profile_cube(spark, folder)))


MARITAL_SHARE_BY_PERIOD_SQL = """
WITH cube AS (""" + PROFILE_CUBE_SQL + """),
p AS (SELECT *, CASE WHEN anio <= 2014 THEN '2010–2014' ELSE '2015–2018' END AS periodo FROM cube),
s AS (SELECT region, periodo, estado_civil, SUM(COALESCE(nacimientos, 0)) AS n FROM p GROUP BY ALL),
t AS (SELECT *, SUM(n) OVER (PARTITION BY region, periodo) AS tot FROM s)
SELECT region, periodo, estado_civil, CAST(n AS BIGINT) AS nacimientos, CAST(tot AS BIGINT) AS total,
       CASE WHEN tot = 0 THEN NULL ELSE CAST(n * 100 AS DOUBLE) / CAST(tot AS DOUBLE) END AS pct
FROM t
"""

REFRESH_COLUMNS = "conjunto string, clave string, subclave string, nacimientos bigint, total bigint, pct double"


def dashboard_refresh_of(
    star: Star,
    desde: int | None = None,
    hasta: int | None = None,
    region: str | None = cat.ALL_REGIONS,
    estados: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Everything one page refresh shows, from one materialised cube.

    The cube is checkpointed once (it is dimension-bounded and small), the
    filters are applied, and the KPI row and the four chart datasets are
    derived from that slice.
    """
    cube = cut_lineage(profile_cube_of(star))
    sliced = slice_cube(cube, desde, hasta, region, estados)
    rates = teen_rate_by_state_year_of(sliced)
    return {
        "kpis": kpis_of(sliced),
        "edad_por_anio": age_share_by_year_of(sliced),
        "escolaridad_por_region": education_share_by_region_of(sliced),
        "tasa_adolescente": rates,
        "mapa_calor": teen_heatmap_of(rates),
        "civil_por_periodo": marital_share_by_period_of(sliced),
    }


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh's KPI row and chart datasets, stacked in one long table.

    ``conjunto`` names the dataset; ``clave`` and ``subclave`` are its
    labels (for the KPI row, the share's name).
    """
    parts = dashboard_refresh_of(read_star(spark, folder))
    k = parts["kpis"]
    kpi_rows = k.select(
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("clave"), F.col(name).alias("pct"))
            for name in ["pct_adol", "pct_media_sup", "pct_soltera"]
        ])),
        "total_nac",
    ).select(
        F.lit("kpis").alias("conjunto"), "clave", F.lit(None).cast("string").alias("subclave"),
        F.col("total_nac").alias(N), F.col("total_nac").alias("total"), "pct",
    )
    age = parts["edad_por_anio"].select(
        F.lit("edad_por_anio").alias("conjunto"), F.col("anio").cast("string").alias("clave"),
        F.col("grupo_edad").alias("subclave"), N, "total", "pct",
    )
    edu = parts["escolaridad_por_region"].select(
        F.lit("escolaridad_por_region").alias("conjunto"), F.col("region").alias("clave"),
        F.col("escolaridad").alias("subclave"), N, "total", "pct",
    )
    teen = parts["tasa_adolescente"].select(
        F.lit("tasa_adolescente").alias("conjunto"), F.col("nombre_estado").alias("clave"),
        F.col("anio").cast("string").alias("subclave"), F.col("adolescentes").alias(N), "total",
        F.col("pct_adol").alias("pct"),
    )
    civil = parts["civil_por_periodo"].select(
        F.lit("civil_por_periodo").alias("conjunto"),
        F.concat_ws(" / ", "region", "periodo").alias("clave"),
        F.col("estado_civil").alias("subclave"), N, "total", "pct",
    )
    return kpi_rows.unionByName(age).unionByName(edu).unionByName(teen).unionByName(civil)


def _heatmap_sql(years: list[int]) -> str:
    cells = [f'COALESCE(MAX(pct_adol) FILTER (WHERE anio = {y}), 0.0) AS "{y}"' for y in years]
    mean = "(" + " + ".join(f'"{y}"' for y in years) + f") / {float(len(years))}"
    return f"""
WITH rates AS ({TEEN_RATE_BY_STATE_YEAR_SQL}),
wide AS (SELECT nombre_estado, {", ".join(cells)} FROM rates GROUP BY nombre_estado)
SELECT nombre_estado, CAST(row_number() OVER (ORDER BY {mean}, nombre_estado) AS INTEGER) AS posicion,
       {", ".join(f'"{y}"' for y in years)}
FROM wide
"""


# The statement for the years 2010-2018 that the loaded star holds.
TEEN_HEATMAP_SQL = _heatmap_sql(list(range(2010, 2019)))
