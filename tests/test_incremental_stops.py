"""An incremental load that stops after any of its writes ends as if it never had."""

from __future__ import annotations

import datetime
import tempfile

import pytest

from starmart.plans import incremental
from starmart.sources import tables


class Stopped(RuntimeError):
    pass


def made_up_feed(spark):
    line = lambda f, n, y, s, teen, t: (f, n, y, s, None, "15-19", teen, "Primaria", "1", "Casada", "Natural", "SSA", "Hospital", t)
    raw = [line(1, 1, "2015", "A", "1", "10"), line(2, 1, "2015", "B", "0", "5"), line(2, 1, "2015", "B", "0", "5"), line(2, 2, "2016", "A", "1", "7"), line(9, 1, "2015", "C", "1", "99")]
    arrived = lambda year: datetime.datetime(year, 3, 1)
    batches = [(1, "a", arrived(2016), 2015, None, "o"), (2, "b", arrived(2017), 2016, None, "o"), (3, "c", arrived(2018), 2016, None, "o")]
    return (
        spark.createDataFrame(raw, tables.FEED_SCHEMA), spark.createDataFrame(batches, tables.BATCHES_SCHEMA),
        spark.createDataFrame([(1, "A", "A", "Norte", "norte")], tables.STATE_CATALOG_SCHEMA),
    )


@pytest.mark.parametrize("step", ["_extend_dimensions", "_rebuild_years", "_record"])
def test_stopped_run_is_repeated_without_lost_or_doubled_rows(spark, monkeypatch, step):
    wh = incremental.IncrementalWarehouse(spark, tempfile.mkdtemp(prefix="stops-") + "/w")
    feed, whole = made_up_feed(spark), getattr(incremental.IncrementalWarehouse, step)

    def stop_after(self, *args):
        whole(self, *args)
        raise Stopped

    for _ in range(2):  # the first run of the two that bring lines stops again and again
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            patched.setattr(incremental.IncrementalWarehouse, step, stop_after)
            incremental.apply_by_arrival_year(wh, *feed)
    journal = incremental.apply_by_arrival_year(wh, *feed)
    assert {tuple(r[c] for c in ("corrida", "anio", "archivos", "lineas", "nacimientos_antes", "nacimientos_despues")) for r in journal.collect()} == {
        (2016, 2015, 1, 1, 0, 10), (2017, 2015, 1, 1, 10, 15), (2017, 2016, 1, 1, 0, 7),
    }
    assert journal.count() == 3
    stored = spark.read.parquet(wh.path("dim_madre")).collect()
    assert len(stored) == 1 and [r["is_adolescente"] for r in wh.dims()["dim_madre"].collect()] == [False]
    assert {r["nombre_estado"]: r["total_nacimientos"] for r in wh.births_by_natural_key().where("anio = 2015").collect()} == {"A": 10, "B": 5}


def test_stored_births_grow_with_their_values_not_with_their_lines(spark):
    wh = incremental.IncrementalWarehouse(spark, tempfile.mkdtemp(prefix="cells-") + "/w")
    raw, batches, catalog = made_up_feed(spark)
    more = raw.where("lote_id = 1").crossJoin(spark.range(2, 500).selectExpr("cast(id as int) as n"))
    wh.apply(raw.union(more.withColumn("fila", more["n"]).drop("n")), batches, catalog)
    assert wh.loaded_cells().count() == 3
    assert {(r["anio"], r["nombre_estado"]): r["total_nacimientos"] for r in wh.births_by_natural_key().collect()} == {
        (2015, "A"): 4990, (2015, "B"): 5, (2016, "A"): 7,
    }


def test_cells_of_a_run_do_not_multiply_by_institution(spark, monkeypatch):
    wh = incremental.IncrementalWarehouse(spark, tempfile.mkdtemp(prefix="places-") + "/w")
    raw, batches, catalog = made_up_feed(spark)
    places = raw.where("lote_id = 1").crossJoin(spark.range(40).selectExpr("cast(id as int) as n"))
    feed = places.withColumn("fila", places["n"]).withColumn("institucion", places["n"].cast("string")).drop("n")
    whole, seen = incremental.IncrementalWarehouse._extend_dimensions, []
    monkeypatch.setattr(incremental.IncrementalWarehouse, "_extend_dimensions", lambda self, new, *args: seen.append(new) or whole(self, new, *args))
    wh.apply(feed, batches, catalog)
    assert [(new.cells.count(), new.deliveries.count()) for new in seen] == [(1, 40)]
    assert wh.dims()["dim_tipo_parto"].count() == 40
    assert [r["total_nacimientos"] for r in wh.births_by_natural_key().collect()] == [400]
