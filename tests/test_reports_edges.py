"""Report and check edge cases on tiny hand-built stars.

All rows here are made up for the tests.
"""

from __future__ import annotations

from starmart.operators.checks import check_report
from starmart.plans import dashboard, quality, reports
from starmart.sources.tables import (
    DIM_ESTADO_SCHEMA,
    DIM_FECHA_SCHEMA,
    DIM_MADRE_SCHEMA,
    DIM_TIPO_PARTO_SCHEMA,
    FACT_SCHEMA,
    Star,
)


def make_star(spark, facts, years=(2018,), states=None):
    """A star with two mother profiles: key 1 teen, key 2 not teen (level 3)."""
    states = states or [(1, 1, "A", "AA", "Norte", "norte"), (2, 2, "B", "BB", "Norte", "norte"),
                        (3, 3, "C", "CC", "Sur-Sureste", "sur"), (4, 4, "D", "DD", "Sur-Sureste", "sur")]
    return Star(
        fact=spark.createDataFrame(facts, FACT_SCHEMA),
        dim_fecha=spark.createDataFrame([(y, y, "2010s", "p") for y in years], DIM_FECHA_SCHEMA),
        dim_estado=spark.createDataFrame(states, DIM_ESTADO_SCHEMA),
        dim_madre=spark.createDataFrame(
            [(1, None, "15-19", True, "Primaria", 1, "Soltera"), (2, None, "20-24", False, "Media superior", 3, "Casada")],
            DIM_MADRE_SCHEMA,
        ),
        dim_tipo_parto=spark.createDataFrame([(1, "Cesárea", "IMSS", "Hospital")], DIM_TIPO_PARTO_SCHEMA),
    )


def test_teen_ranking_nulls_first_and_ties(spark):
    # Teen / total: A none / 10, B 5 / 10, C 10 / 20, D 1 / 10.
    facts = [(1, 2018, 1, 2, 1, 10), (2, 2018, 2, 1, 1, 5), (3, 2018, 2, 2, 1, 5), (4, 2018, 3, 1, 1, 10),
             (5, 2018, 3, 2, 1, 10), (6, 2018, 4, 1, 1, 1), (7, 2018, 4, 2, 1, 9)]
    rows = reports.teen_ranking_of(make_star(spark, facts)).collect()
    assert [(r["nombre_estado"], r["ranking"], r["pct_adolescente"]) for r in rows] == [
        ("A", 1, None), ("B", 2, 50.0), ("C", 2, 50.0), ("D", 4, 10.0),
    ]


def test_education_trend_skips_missing_year(spark):
    facts = [(1, 2010, 1, 1, 1, 1), (2, 2010, 1, 2, 1, 1), (3, 2012, 1, 1, 1, 1), (4, 2012, 1, 2, 1, 3)]
    star = make_star(spark, facts, years=(2010, 2012))
    rows = reports.education_trend_of(star).collect()
    assert [(r["anio"], r["nivel_escolar_ponderado"], r["delta_escolaridad"]) for r in rows] == [
        (2010, 2.0, None), (2012, 2.5, 0.5),
    ]


def test_geo_hierarchy_root_and_empty_state(spark):
    facts = [(1, 2018, 1, 1, 1, 4), (2, 2018, 3, 1, 1, 6)]
    star = make_star(spark, facts)
    plain = {(r["nivel"], r["nombre"]): r["nacimientos_totales"] for r in reports.geo_hierarchy_of(star).collect()}
    assert plain[("pais", "México")] == 0 and plain[("estado", "B")] == 0
    assert plain[("region", "Norte")] == 4 and plain[("region", "Sur-Sureste")] == 6
    rooted = reports.geo_hierarchy_of(star, total_root=True).collect()
    assert {r["nombre"]: r["nacimientos_totales"] for r in rooted}["México"] == 10


def test_kpis_of_empty_slice_are_zero(spark):
    star = make_star(spark, [(1, 2018, 1, 1, 1, 4)])
    cube = dashboard.profile_cube_of(star)
    row = dashboard.kpis_of(dashboard.slice_cube(cube, desde=2030)).first()
    assert tuple(row) == (0, 0.0, 0.0, 0.0)


def test_slice_with_empty_state_list_keeps_all_states(spark):
    star = make_star(spark, [(1, 2018, 1, 1, 1, 4), (2, 2018, 2, 1, 1, 4)])
    cube = dashboard.profile_cube_of(star)
    assert dashboard.slice_cube(cube, estados=[]).count() == 2
    assert dashboard.slice_cube(cube, estados=["A"]).count() == 1


def test_heatmap_orders_by_zero_filled_mean(spark):
    rates = spark.createDataFrame(
        [("A", 2010, 0, 0, 30.0), ("B", 2010, 0, 0, 20.0), ("B", 2011, 0, 0, 20.0)],
        "nombre_estado string, anio int, adolescentes long, total long, pct_adol double",
    )
    rows = dashboard.teen_heatmap_of(rates).collect()
    assert [(r["nombre_estado"], r["posicion"], r["2011"]) for r in rows] == [("A", 1, 0.0), ("B", 2, 20.0)]


def test_checks_fail_and_warn(spark):
    facts = [(1, 2018, 1, 1, 1, -2), (2, 2018, None, 1, 1, 5)]
    fact = spark.createDataFrame(facts, FACT_SCHEMA)
    rows = {r["check_name"]: r for r in check_report(
        fact, [quality.null_keys_check(), quality.negative_counts_check(), quality.coverage_check(32)]
    ).collect()}
    assert rows["null_keys"]["observed"] == 1 and not rows["null_keys"]["passed"]
    assert rows["negative_counts"]["observed"] == 1 and not rows["negative_counts"]["passed"]
    assert rows["state_coverage"]["severity"] == "warning" and not rows["state_coverage"]["passed"]


def test_region_filter_on_slice_and_filter_choices(spark):
    star = make_star(spark, [(1, 2018, 1, 1, 1, 4), (2, 2018, 3, 1, 1, 6), (3, 2018, 4, 2, 1, 1)])
    cube = dashboard.profile_cube_of(star)
    assert {r["nombre_estado"] for r in dashboard.slice_cube(cube, region="Sur-Sureste").collect()} == {"C", "D"}
    options = dashboard.filter_options_of(cube, region="Sur-Sureste").collect()
    states = [(r["posicion"], r["valor"], r["por_defecto"]) for r in options if r["faceta"] == "estado"]
    assert states == [(1, "C", True), (2, "D", True)]
    regions = sorted((r["posicion"], r["valor"]) for r in options if r["faceta"] == "region")
    assert regions == [(1, "Todas"), (2, "Norte"), (3, "Sur-Sureste")]
