"""Correction lists and restatements worked out by hand, on feeds made up for the tests."""

from __future__ import annotations

import tempfile
import unicodedata

from starmart.plans import corrections, restatement, warehouse
from starmart.sources import tables

CATALOG = [(1, "Río Alto", "RA", "Norte", "norte"), (2, "Llano", "LL", "Centro", "centro"), (3, "LLANO ", "L2", "Centro", "centro")]


def feed(spark, lines):
    """Raw lines from (file, line, year, state, births); all else is equal."""
    rows = [(f, n, y, s, None, "20-24", "0", "Primaria", "1", "Casada", "Natural", "SSA", "Hospital", t) for f, n, y, s, t in lines]
    return spark.createDataFrame(rows, tables.FEED_SCHEMA)


def catalog(spark, rows=CATALOG):
    return spark.createDataFrame(rows, tables.STATE_CATALOG_SCHEMA)


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_every_spelling_of_a_state_counts(spark):
    raw = feed(spark, [
        (1, 1, "2015", "Río Alto", "10"), (1, 2, "2015", unicodedata.normalize("NFD", "RÍO ALTO"), "5"), (1, 2, "2015", unicodedata.normalize("NFD", "RÍO ALTO"), "5"),
        (1, 3, "2015", " rio alto\t", "-1"), (1, 4, "2015", "Llano", "7"), (1, 5, None, "Río Alto", "3"), (1, 6, "2016", "rio alto", "2"),
    ])
    target = tempfile.mkdtemp(prefix="spellings-")
    births = corrections.respelled_births(raw, catalog(spark), target)
    assert rows_of(births) == {(2015, 1, "Río Alto", "Norte", 14, 10, 2), (2016, 1, "Río Alto", "Norte", 2, 0, 1)}
    # "Llano" fits two states, so it belongs to none.
    assert [r["estado"] for r in spark.read.parquet(target).where("clave is null").collect()] == ["Llano"]


def test_years_list_the_states_they_lack(spark):
    raw = feed(spark, [(1, 1, "2015", "Río Alto", "0"), (1, 2, "2016", "Elsewhere", "4"), (1, 3, "2017", None, "4")])
    found = corrections.missing_states(raw, catalog(spark, CATALOG[:2]))
    assert rows_of(found) == {(2015, 2, "Llano", "Centro"), (2016, 1, "Río Alto", "Norte"), (2016, 2, "Llano", "Centro")}


def test_only_negative_lines_of_negative_cells_are_listed(spark):
    raw = feed(spark, [
        (1, 1, "2015", "Llano", "-5"), (2, 1, "2015", "Llano", "2"), (2, 1, "2015", "Llano", "2"),
        (1, 2, "2016", "Llano", "-5"), (1, 3, "2016", "Llano", "9"), (3, 1, "2015", "Llano", "-1"),
    ])
    batches = spark.createDataFrame([(1, "a.csv", None, 2015, None, "north office")], tables.BATCHES_SCHEMA)
    assert rows_of(corrections.negative_lines(raw, batches)) == {
        (1, 1, "a.csv", "north office", 2015, "Llano", -5, -4), (3, 1, None, None, 2015, "Llano", -1, -4),
    }


def test_revised_slices_replace_earlier_ones_as_a_whole(spark):
    original = feed(spark, [(1, 1, "2015", "Llano", "10"), (1, 2, "2015", "Río Alto", "20"), (1, 3, "2016", "Llano", "30")])
    revised = feed(spark, [(1, 1, "2015", "Llano", "4"), (1, 1, "2015", "Llano", "4"), (1, 2, "2017", "Llano", "1"), (1, 3, "2016", "", "9")])
    target = tempfile.mkdtemp(prefix="restated-")
    expected = {(2015, "Llano", "revisado", 10, 4), (2015, "Río Alto", "original", 20, 20), (2016, "Llano", "original", 30, 30), (2017, "Llano", "revisado", 0, 1)}
    stored = []
    for _ in range(2):
        assert rows_of(restatement.restate(spark, original, revised, catalog(spark), target)) == expected
        stored.append(rows_of(warehouse.read_written_star(spark, target).fact))
    assert stored[0] == stored[1] and len(stored[0]) == 4


def test_cubes_differ_by_value_presence_and_null_cells(spark):
    schema = "anio int, nombre_estado string, grupo_edad string, escolaridad string, estado_civil string, region string, nacimientos long"
    cell = lambda state, births, region="r": (2015, state, "20-24", "Primaria", None, region, births)
    loaded = spark.createDataFrame([cell("A", 3), cell("A", 4, "s"), cell("B", 1), cell("C", None)], schema)
    rebuilt = spark.createDataFrame([cell("A", 7), cell("B", 2), cell("D", 0), cell(None, 5)], schema)
    found = {(r["nombre_estado"], r["cargado"], r["reconstruido"], r["cambio"]) for r in restatement.compare_cubes(loaded, rebuilt).collect()}
    assert found == {("B", 1, 2, "distinto"), ("C", 0, None, "ausente"), ("D", None, 0, "nuevo"), (None, None, 5, "nuevo")}
