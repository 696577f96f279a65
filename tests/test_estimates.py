"""Estimates and corrections worked out by hand, on feeds and cubes made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from math import log

import numpy as np
import pytest

from starmart.plans import calibration, conform, corrections, dashboard, estimates
from starmart.sources import tables
from tests.conftest import data_folder
from tests.test_corrections import CATALOG, catalog, rows_of


def feed(spark, lines):
    """Raw lines from (line, year, state, age band, teen flag, education, births) of file 1."""
    rows = [(1, n, y, s, None, g, f, e, None, "Casada", "Natural", "SSA", "Hospital", t) for n, y, s, g, f, e, t in lines]
    return spark.createDataFrame(rows, tables.FEED_SCHEMA)


def test_one_contradicting_line_hides_a_profile(spark):
    raw = feed(spark, [
        (1, "2015", "Llano", "15-19", "1", "Primaria", "10"), (1, "2015", "Llano", "15-19", "1", "Primaria", "10"),
        (2, None, "Llano", "15-19", "0", "Primaria", "1"), (3, "2015", "Llano", "15-19", "1", "Superior", "5"),
        (4, "2015", "Llano", "20-24", "0", "Superior", "5"), (5, "2016", "Llano", "20-24", "0", "Superior", "0"),
    ])
    found = estimates.missed_teen_births(conform.conform_feed(raw))
    # The rejected second line turns the first one's profile to false.
    assert rows_of(found) == {(2015, "Llano", 20, 15, 15, 5, 75.0, 25.0), (2016, "Llano", 0, 0, 0, 0, None, None)}


def test_unknown_education_follows_similar_mothers(spark):
    raw = feed(spark, [
        (1, "2015", "Llano", "15-19", "1", " PRIMARIA", "3"), (2, "2015", "Llano", "15-19", "1", None, "1"),
        (3, "2015", "Llano", "20-24", "0", "Superior", "1"), (4, "2015", "Llano", "35+", "0", "other", "5"),
        (5, "2016", "Llano", "35+", "0", "No especificado", "2"),
    ])
    found = {r["anio"]: r for r in estimates.education_with_estimates(raw, catalog(spark, CATALOG[:2])).collect()}
    assert (found[2015]["nacimientos"], found[2015]["sin_dato"], found[2015]["nivel_carga"]) == (10, 6, 1.9)
    # Level 1 for the second line; 7/4, the mean of all known ones, for the fourth.
    assert found[2015]["nivel_estimado"] == pytest.approx((3 + 1 + 4 + 5 * 7 / 4) / 10)
    assert (found[2016]["nivel_carga"], found[2016]["nivel_estimado"]) == (2.0, None)


def test_effects_add_up_to_the_change_of_the_share(spark):
    cube = dashboard.profile_cube(spark, data_folder("sf0.001"))
    births = defaultdict(lambda: [0, 0])
    for r in cube.collect():
        births[r["anio"]][0] += r["nacimientos"] or 0
        births[r["anio"]][1] += (r["nacimientos"] or 0) * r["is_adolescente"]
    share = {year: 100 * teen / n for year, (n, teen) in births.items()}
    effects = defaultdict(float)
    for r in estimates.share_drivers(cube).collect():
        effects[r["anio"], r["factor"]] += r["efecto_interno"] + r["efecto_peso"]
    years = sorted(share)
    assert len(effects) == 3 * (len(years) - 1)
    for before, year in zip(years, years[1:]):
        for factor in estimates.SHARE_FACTORS:
            assert effects[year, factor] == pytest.approx(share[year] - share[before])


def test_recent_years_grow_as_earlier_ones_did(spark):
    lines = [(2010, 2010, 100), (2010, 2011, 20), (2010, 2012, 12), (2011, 2011, 200), (2011, 2012, 40), (2012, 2012, 50), (2009, 2010, 7),
             (2013, 2012, 9), (2010, 2010, 5000)]
    raw = spark.createDataFrame([
        (registered, n, str(year), "Llano", None, "20-24", "0", "Primaria", None, "Casada", "Natural", "SSA", "Hospital", str(births))
        for n, (year, registered, births) in enumerate(lines)
    ], tables.FEED_SCHEMA)
    batches = spark.createDataFrame([(y, "f", None, y, None, "o") for y in (2010, 2011, 2012)], tables.BATCHES_SCHEMA)
    found = {r["anio"]: (r["registrados"], r["esperados"], r["pendientes"]) for r in estimates.expected_births(conform.conform_feed(raw), batches, 1000).collect()}
    # After one year 360 births for 300, after two 132 for 120.
    assert found == {2010: (132, 132.0, 0.0), 2011: (240, pytest.approx(264), pytest.approx(24)), 2012: (50, pytest.approx(66), pytest.approx(16))}
    none_yet = estimates.expected_births(conform.conform_feed(raw.where("total_nacimientos in ('12', '50')")), batches, None)
    assert rows_of(none_yet) == {(2012, "Llano", 50, 50.0, 0.0)}


def test_lines_are_judged_by_the_sum_of_their_state_totals(spark):
    raw = feed(spark, [
        (1, "2015", "Llano", None, None, None, "11"), (1, "2015", "Llano", None, None, None, "11"), (2, "2015", "Llano", None, None, None, "10"),
        (3, "2016", "Llano", None, None, None, "1"), (4, "2017", "Llano", None, None, None, "99"), (5, "2015", "llano", None, None, None, "99"),
    ])
    totals = spark.createDataFrame([(1, "Llano", 2015, 4), (2, "Llano", 2015, 6), (3, "Llano", 2016, 0), (4, "Llano", 2017, None)], tables.ALLOC_TOTALS_SCHEMA)
    found = corrections.lines_above_totals(raw, totals)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2015, "Llano", 11, 10), (1, 3, 2016, "Llano", 1, 0)]


def test_calibrated_births_meet_every_total(spark):
    folder = data_folder("sf0.001")
    cube = dashboard.profile_cube(spark, folder)
    totals, weights, states = (tables.read_table(spark, folder, name) for name in ("alloc_totals", "alloc_weights", "state_catalog"))
    found = calibration.calibrate(cube, totals, weights, states).toPandas()
    official = totals.groupBy("nombre_estado", "anio").sum("total").where("`sum(total)` > 0").toPandas().set_index(["nombre_estado", "anio"])["sum(total)"]
    by_state = found.groupby(["nombre_estado", "anio"])["nacimientos"].sum()
    assert len(by_state) == len(official) and ((by_state / official - 1).abs() <= 1e-6).all()
    shares = calibration.trend_weights_of(weights).toPandas()
    regions = found.groupby(["region", "anio"])["nacimientos"].sum()
    for weight_set, column in (("edad", "grupo_edad"), ("escolaridad", "escolaridad")):
        peso = shares[shares["weight_set"] == weight_set].set_index(["region", "anio", "categoria"])["peso"]
        for (region, year, category), births in found.groupby(["region", "anio", column])["nacimientos"].sum().items():
            assert births == pytest.approx(peso[region, year, category] * regions[region, year], rel=1e-6)
    # Marital status has no factor of its own: it keeps the proportions it had.
    for _, group in found.groupby(["nombre_estado", "anio", "grupo_edad", "escolaridad"]):
        factors = [log(n / start) for n, start in zip(group["nacimientos"], group["inicial"])]
        assert max(factors) - min(factors) < 1e-9


def test_contradicting_totals_are_refused():
    first = np.array([0, 1])
    with pytest.raises(ValueError, match="contradict"):
        calibration.fit(np.ones(2), [(first, np.array([1.0, 2.0])), (first, np.array([2.0, 1.0]))])
