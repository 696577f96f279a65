"""Published versions, and changes applied to a running database, on stars made up for the tests."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from starmart.plans import conform, merge_changes, versions, warehouse
from starmart.sources.tables import read_star
from tests.conftest import data_folder
from tests.test_corrections import catalog, feed, rows_of
from tests.test_star_exports import FACTS, star


def test_readers_see_whole_versions_only(spark):
    store = versions.VersionedWarehouse(spark, os.path.join(tempfile.mkdtemp(prefix="versions-"), "births"))
    given = star(spark, FACTS)
    assert store.publish(given) == 1
    with pytest.raises(warehouse.LoadCheckFailed):
        store.load(feed(spark, [(1, 1, "2015", "Llano", "-5")]), catalog(spark))
    assert store.current_version() == 1 and rows_of(store.read().fact) == set(FACTS)
    failed = spark.read.parquet(os.path.join(store.root, "failed_loads", "*"))
    assert [r["check_name"] for r in failed.where("severity = 'error' and not passed").collect()] == ["negative_counts"]

    reader = store.read()
    assert store.load(feed(spark, [(1, 1, "2015", "Llano", "5")]), catalog(spark)) == 2
    # Someone who began to read before the switch still has the old tables.
    assert rows_of(reader.fact) == set(FACTS)
    assert [r["total_nacimientos"] for r in store.read().fact.collect()] == [5]
    store.return_to(1)
    assert store.current_version() == 1
    for name, df in store.read().tables().items():
        assert sorted(map(str, df.collect())) == sorted(map(str, given.tables()[name].collect()))
    assert store.publish(given) == 3 and store.read(2).fact.count() == 1
    with pytest.raises(ValueError, match="no version 9"):
        store.return_to(9)


def cells(spark, folder, con):
    """The database's star as Spark reads it."""
    for name in warehouse.STAR_TABLES:
        con.execute(f"COPY dwh.{name} TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return read_star(spark, folder)


def test_applied_changes_leave_the_new_load(spark):
    source, target = data_folder("sf0.001"), tempfile.mkdtemp(prefix="merge-")
    loaded = read_star(spark, source)
    # A year, a state and a delivery type that the loaded star lacks.
    raw = feed(spark, [(1, 1, "2031", "Llano", "7"), (1, 2, "2015", "Llano", "5"), (1, 3, "2031", "Llano", "1")])
    fresh = warehouse.build_star(conform.conform_feed(raw), catalog(spark)).star
    changes = merge_changes.export_changes(spark, loaded, fresh, target)
    counts = {r["operacion"]: r["count"] for r in changes.groupBy("operacion").count().collect()}
    assert counts == {"borrar": loaded.fact.count(), "insertar": 2}

    con = duckdb.connect()
    con.execute("CREATE SCHEMA dwh")
    for name in warehouse.STAR_TABLES:
        con.execute(f"CREATE TABLE dwh.{name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    fields = "operacion VARCHAR, nacimiento_id BIGINT, fecha_key INT, estado_key INT, madre_key INT, tipo_parto_key INT, total_nacimientos BIGINT"
    con.execute(f"CREATE TABLE cambios ({fields})")
    for table, folder in [*[(f"dwh.{name}", name) for name in merge_changes.MEMBERS], ("cambios", "cambios")]:
        if any(os.path.getsize(os.path.join(target, folder, f)) for f in os.listdir(os.path.join(target, folder)) if f.startswith("part-")):
            con.execute(f"COPY {table} FROM '{target}/{folder}/part-*' (DELIMITER '\t', NULLSTR '\\N', HEADER false, QUOTE '')")
    for statement in merge_changes.merge_statements("dwh"):
        con.execute(statement)
    after = cells(spark, tempfile.mkdtemp(prefix="merged-"), con)
    assert rows_of(merge_changes.cells_of(after).drop("nacimiento_id")) == rows_of(merge_changes.cells_of(fresh).drop("nacimiento_id"))
    assert merge_changes.changes_between(after, fresh).count() == 0
    # Members keep their keys; the new ones follow.
    assert rows_of(loaded.dim_estado) < rows_of(after.dim_estado) and rows_of(loaded.dim_tipo_parto) < rows_of(after.dim_tipo_parto)
    script = open(os.path.join(target, "merge.sql"), encoding="utf-8").read()
    assert script.index("BEGIN;") < script.index("dim_madre FROM") < script.index("DELETE FROM") < script.index("COMMIT;")


def test_repeated_cells_keep_the_smallest_id(spark):
    loaded = star(spark, [(5, 2016, 1, 3, 1, 10), (2, 2016, 1, 3, 1, None), (3, None, 1, 3, 1, 1), (4, 2016, 2, 3, 1, 6)])
    fresh = star(spark, [(1, 2016, 1, 3, 1, 10), (2, 2016, 2, 3, 1, 6)])
    found = {(r["operacion"], r["nacimiento_id"], r["total_nacimientos"]) for r in merge_changes.changes_between(loaded, fresh).collect()}
    assert found == {("borrar", 5, None), ("borrar", 3, None), ("actualizar", 2, 10)}
