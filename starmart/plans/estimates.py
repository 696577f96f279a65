"""How far the loaded figures can be trusted: what the load's rules hide, and estimates that correct for it.

Every job reduces the feed or the fact to small cells in one pass, bounded by
the values of their columns, and computes shares and means from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.functions.numbers import safe_divide
from starmart.functions.text import strip_ws
from starmart.plans.conform import (
    FEED_CONFORM_SQL, accepted, capitalized_label, conform_feed, count_value, education_label_and_level, enrich_state, padded_label,
    spread, without_copies, year_value,
)
from starmart.plans.dashboard import PROFILE_CUBE_SQL, profile_cube_of
from starmart.plans.warehouse import MOTHER_NATURAL_KEY
from starmart.session import cut_lineage
from starmart.sources.tables import read_feed, read_star, read_table

SLICE = ["anio", "estado"]
SHARE_FACTORS = ["nombre_estado", "escolaridad", "estado_civil"]


def missed_teen_births(conformed: DataFrame) -> DataFrame:
    """Teen births per year and state by age band, by each line's own flag and by the flag of its mother profile.

    The load gives a profile the flag false as soon as one of its lines says
    so; reports over the star then miss the births of all its other lines.
    """
    cells = conformed.groupBy(*SLICE, *MOTHER_NATURAL_KEY, "is_adolescente").agg(F.sum("total_nacimientos").alias("n"))
    cells = cut_lineage(cells)
    profiles = cells.groupBy(*MOTHER_NATURAL_KEY).agg(F.bool_and("is_adolescente").alias("is_teen_profile"))
    births = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    sums = accepted(cells).join(profiles, MOTHER_NATURAL_KEY)
    sums = sums.groupBy(*SLICE).agg(
        F.sum("n").alias("nacimientos"), births(F.col("grupo_edad").isin(cat.TEEN_BANDS)).alias("por_edad"),
        births(F.col("is_adolescente")).alias("por_linea"), births(F.col("is_teen_profile")).alias("por_perfil"),
    )
    percent = lambda part: safe_divide(F.lit(100) * F.col(part), "nacimientos").alias(f"pct_{part}")
    return sums.select("*", percent("por_edad"), percent("por_perfil"))


def teen_births_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Teen births that a load of ``folder``'s revised feed would hide."""
    return missed_teen_births(conform_feed(spread(read_table(spark, folder, "birth_feed_revised"))))


def education_with_estimates(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean education level per year and region: as loaded, and with unknown levels estimated from similar mothers.

    The load counts unknown education as level 2.  The estimate gives such births the mean
    level of known ones of the same year, region, age band and marital status or, if there
    are none, of the same year and region.
    """
    group = ["anio", "region", "grupo_edad", "estado_civil"]
    lines = accepted(without_copies(raw, raw.select(
        "lote_id", "fila", year_value("anio").alias("anio"), strip_ws("estado").alias("estado"),
        padded_label("grupo_edad", cat.UNSPECIFIED).alias("grupo_edad"), capitalized_label("estado_civil").alias("estado_civil"),
        education_label_and_level("escolaridad")[1].alias("level"),
        F.coalesce(F.lower(strip_ws("escolaridad")).isin([name.lower() for name in cat.EDUCATION_LEVELS]), F.lit(False)).alias("is_known"),
        count_value("total_nacimientos").alias("n"),
    )))
    cells = cut_lineage(lines.groupBy(*SLICE, "grupo_edad", "estado_civil", "level", "is_known").agg(F.sum("n").alias("n")))
    known = lambda value: F.sum(F.when(F.col("is_known"), value).otherwise(0))
    groups = enrich_state(cells, catalog, "estado").groupBy(*group).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("level")).alias("levels"),
        known(F.col("n")).alias("known"), known(F.col("n") * F.col("level")).alias("known_levels"),
    ).withColumn("unknown", F.col("n") - F.col("known")).withColumn("similar", safe_divide("known_levels", "known"))
    sums = groups.groupBy("anio", "region").agg(
        *[F.sum(c).alias(c) for c in ("n", "levels", "known", "known_levels", "unknown")],
        F.coalesce(F.sum(F.col("unknown") * F.col("similar")), F.lit(0)).alias("estimated"),
        F.sum(F.when(F.col("similar").isNull(), F.col("unknown")).otherwise(0)).alias("without_similar"),
    )
    all_levels = F.col("known_levels") + F.col("estimated") + F.col("without_similar") * safe_divide("known_levels", "known")
    return sums.select(
        "anio", "region", F.col("n").alias("nacimientos"), F.col("unknown").alias("sin_dato"),
        safe_divide("levels", "n").alias("nivel_carga"), safe_divide(all_levels, "n").alias("nivel_estimado"),
    )


def education_unknown_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Education levels of ``folder``'s revised feed with and without the load's default for unknown education."""
    return education_with_estimates(spread(read_table(spark, folder, "birth_feed_revised")), read_table(spark, folder, "state_catalog"))


def share_drivers(cube: DataFrame) -> DataFrame:
    """What moved the national teen share from one year to the next, by state, education and marital status.

    ``efecto_interno`` is the change of the share within a category,
    ``efecto_peso`` that of the category's weight; for each year and factor they add up to the whole change.
    """
    births = F.coalesce("nacimientos", F.lit(0))
    category = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("categoria")) for f in SHARE_FACTORS]))
    teen = F.when(F.col("is_adolescente"), births).otherwise(0)
    cells = cut_lineage(cube.select("anio", births.alias("n"), teen.alias("teen"), category).groupBy("anio", "factor", "categoria").agg(
        F.sum("n").alias("n"), F.sum("teen").alias("teen")
    ))
    # One row per year.
    years = cells.where(F.col("factor") == SHARE_FACTORS[0]).groupBy("anio").agg(F.sum("n").alias("total"))
    order = Window.orderBy("anio")
    years = years.select("anio", "total", F.lead("anio").over(order).alias("next"), F.row_number().over(order).alias("place"))
    of_year = cells.join(years, "anio")
    side = lambda year, now: of_year.select(
        F.col(year).alias("anio"), "factor", "categoria",
        *[F.when(F.lit(now == side), F.col(c)).alias(f"{c}{int(side)}") for side in (False, True) for c in ("n", "teen")],
    )
    both = side("anio", True).join(years.where("place > 1").select("anio"), "anio", "left_semi").unionByName(side("next", False).where("anio is not null"))
    pairs = both.groupBy("anio", "factor", "categoria").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n0", "teen0", "n1", "teen1")])
    totals = years.select("anio", F.col("total").alias("total1")).join(years.select(F.col("next").alias("anio"), F.col("total").alias("total0")), "anio")
    p0, p1 = safe_divide("n0", "total0"), safe_divide("n1", "total1")
    t0, t1 = safe_divide("teen0", "n0"), safe_divide("teen1", "n1")
    shares = pairs.where("n0 <> 0 or n1 <> 0").join(totals, "anio").select(
        "anio", "factor", "categoria", p0.alias("p0"), p1.alias("p1"), F.coalesce(t0, t1).alias("t0"), F.coalesce(t1, t0).alias("t1")
    )
    return shares.select(
        "anio", "factor", "categoria", F.expr("100 * (t1 - t0) * (p0 + p1) / 2").alias("efecto_interno"),
        F.expr("100 * (p1 - p0) * (t0 + t1) / 2").alias("efecto_peso"),
    )


def teen_share_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers of the teen share over the star in ``folder``."""
    return share_drivers(profile_cube_of(read_star(spark, folder)))


def expected_births(conformed: DataFrame, batches: DataFrame, most_births: int | None) -> DataFrame:
    """Births per year and state so far, and how many to expect once late registrations are in.

    The chain-ladder method: for every delay in years, the births known after it
    divided by those known a year earlier, over all years old enough to tell.  A
    year's births grow by the factors of the delays that it hasn't reached yet.
    Lines with more than ``most_births`` births are mistakes and are left out.
    """
    lines = accepted(conformed).join(batches.select("lote_id", F.col("anio_registro").alias("registered")), "lote_id").where("registered >= anio")
    if most_births is not None:
        lines = lines.where(F.col("total_nacimientos") <= most_births)
    cells = cut_lineage(lines.groupBy(*SLICE, "registered").agg(F.sum("total_nacimientos").alias("n")))
    first, last = cells.agg(F.min("registered"), F.max("registered")).first()
    cells = cells.where(F.col("anio") >= F.lit(first))
    births = cells.groupBy(*SLICE).agg(F.sum("n").alias("registrados"))

    delay = F.col("registered") - F.col("anio")
    national = cells.groupBy("anio", delay.alias("delay")).agg(F.sum("n").alias("n")).where(F.col("anio") < F.lit(last))
    steps = national.select("delay", "n", F.explode(F.sequence(F.greatest("delay", F.lit(1)), F.lit(last) - F.col("anio"))).alias("step"))
    before = F.sum(F.when(F.col("delay") < F.col("step"), F.col("n")).otherwise(0))
    growth = steps.groupBy("step").agg(F.when(before > 0, safe_divide(F.sum("n"), before)).alias("factor"))
    ahead = growth.select("factor", F.explode(F.sequence(F.lit(last) - F.col("step") + 1, F.lit(last))).alias("anio"))
    # A year needs one factor for each year since the first; without all of them nothing can be said.
    whole = F.count("factor") == F.col("anio") - F.lit(first)
    factors = ahead.groupBy("anio").agg(F.when(whole, F.product("factor")).alias("factor"))
    expected = F.col("registrados") * F.when(F.col("anio") == F.lit(first), F.lit(1.0)).otherwise(F.col("factor"))
    return births.join(factors, "anio", "left").select(*SLICE, "registrados", expected.alias("esperados"), (expected - F.col("registrados")).alias("pendientes"))


def late_births_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Expected births from ``folder``'s feed; no line can hold more than the largest official total."""
    most = read_table(spark, folder, "alloc_totals").agg(F.max("total")).first()[0]
    return expected_births(conform_feed(spread(read_feed(spark, folder))), read_table(spark, folder, "feed_batches"), most)


_REVISED = FEED_CONFORM_SQL.replace("birth_feed", "birth_feed_revised")
_ACCEPTED = "anio IS NOT NULL AND estado IS NOT NULL AND estado <> ''"
TEEN_BIRTHS_MISSED_SQL = f"""
WITH c AS (SELECT *, bool_and(is_adolescente) OVER (PARTITION BY grupo_edad, escolaridad, estado_civil) AS perfil FROM ({_REVISED})),
s AS (SELECT anio, estado, SUM(total_nacimientos) AS n,
             COALESCE(SUM(total_nacimientos) FILTER (WHERE grupo_edad IN ('< 15', '15-19')), 0) AS e,
             COALESCE(SUM(total_nacimientos) FILTER (WHERE is_adolescente), 0) AS l,
             COALESCE(SUM(total_nacimientos) FILTER (WHERE perfil), 0) AS p
      FROM c WHERE {_ACCEPTED} GROUP BY ALL)
SELECT anio, estado, CAST(n AS BIGINT) AS nacimientos, CAST(e AS BIGINT) AS por_edad, CAST(l AS BIGINT) AS por_linea,
       CAST(p AS BIGINT) AS por_perfil, 100 * e / NULLIF(n, 0) AS pct_por_edad, 100 * p / NULLIF(n, 0) AS pct_por_perfil
FROM s
"""

EDUCATION_UNKNOWN_EFFECT_SQL = f"""
WITH k AS (SELECT DISTINCT lote_id, fila, COALESCE(regexp_matches(lower(escolaridad),
             '^\\s*(sin escolaridad|primaria|secundaria|media superior|superior)\\s*$'), false) AS known FROM birth_feed_revised),
c AS (SELECT f.*, known, COALESCE(region, 'Centro') AS region, total_nacimientos AS n
      FROM ({_REVISED}) f JOIN k USING (lote_id, fila) LEFT JOIN state_catalog s ON s.nombre = f.estado WHERE {_ACCEPTED}),
m AS (SELECT *, SUM(n * nivel_escolar) FILTER (WHERE known) OVER g / NULLIF(SUM(n) FILTER (WHERE known) OVER g, 0) AS of_group,
             SUM(n * nivel_escolar) FILTER (WHERE known) OVER r / NULLIF(SUM(n) FILTER (WHERE known) OVER r, 0) AS anywhere
      FROM c WINDOW g AS (PARTITION BY anio, region, grupo_edad, estado_civil), r AS (PARTITION BY anio, region))
SELECT anio, region, CAST(SUM(n) AS BIGINT) AS nacimientos, CAST(COALESCE(SUM(n) FILTER (WHERE NOT known), 0) AS BIGINT) AS sin_dato,
       SUM(n * nivel_escolar) / NULLIF(SUM(n), 0) AS nivel_carga,
       CASE WHEN MAX(anywhere) IS NOT NULL
            THEN SUM(n * CASE WHEN known THEN nivel_escolar ELSE COALESCE(of_group, anywhere) END) / NULLIF(SUM(n), 0) END AS nivel_estimado
FROM m GROUP BY anio, region
"""

TEEN_SHARE_DRIVERS_SQL = f"""
WITH c AS (SELECT *, COALESCE(nacimientos, 0) AS n FROM ({PROFILE_CUBE_SQL})),
y AS (SELECT anio, SUM(n) AS total, lag(anio) OVER (ORDER BY anio) AS before FROM c GROUP BY anio),
u AS (""" + " UNION ALL ".join(
    f"SELECT anio, '{f}' AS factor, {f} AS categoria, SUM(n) AS n, SUM(CASE WHEN is_adolescente THEN n ELSE 0 END) AS teen FROM c GROUP BY anio, {f}"
    for f in SHARE_FACTORS
) + """),
k AS (SELECT y.anio, y.before, y.total AS total1, b.total AS total0, f.factor, f.categoria
      FROM y JOIN y b ON b.anio = y.before, (SELECT DISTINCT factor, categoria FROM u) f),
s AS (SELECT k.anio, k.factor, k.categoria, COALESCE(a.n, 0) / NULLIF(total0, 0) AS p0, COALESCE(b.n, 0) / NULLIF(total1, 0) AS p1,
             a.teen / NULLIF(a.n, 0) AS t0, b.teen / NULLIF(b.n, 0) AS t1
      FROM k LEFT JOIN u a ON a.anio = k.before AND a.factor = k.factor AND a.categoria = k.categoria
      LEFT JOIN u b ON b.anio = k.anio AND b.factor = k.factor AND b.categoria = k.categoria
      WHERE COALESCE(a.n, 0) <> 0 OR COALESCE(b.n, 0) <> 0)
SELECT anio, factor, categoria, 100 * (COALESCE(t1, t0) - COALESCE(t0, t1)) * (p0 + p1) / 2 AS efecto_interno,
       100 * (p1 - p0) * (COALESCE(t0, t1) + COALESCE(t1, t0)) / 2 AS efecto_peso
FROM s
"""
