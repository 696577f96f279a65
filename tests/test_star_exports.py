"""Repairing, registering and exporting a small star, worked out by hand."""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart.plans import key_repair, postgres_files, warehouse
from starmart.sources import tables
from starmart.sources.tables import Star


def star(spark, facts):
    """A made-up star: two mother rows share a natural key but not the teen flag, and one place holds special characters."""
    return Star(
        fact=spark.createDataFrame(facts, tables.FACT_SCHEMA),
        dim_fecha=spark.createDataFrame([(2016, 2016, "2010s", "b")], tables.DIM_FECHA_SCHEMA),
        dim_estado=spark.createDataFrame([(1, None, "Uno", None, "Centro", "centro"), (2, 5, "Dos", "D", "Norte", "norte")], tables.DIM_ESTADO_SCHEMA),
        dim_madre=spark.createDataFrame([
            (7, None, "15-19", False, "Primaria", 1, "Casada"), (3, None, "15-19", True, "Primaria", 1, "Casada"),
            (4, None, None, True, "Primaria", 1, "Casada"), (5, None, None, True, "Primaria", 1, "Casada"),
        ], tables.DIM_MADRE_SCHEMA),
        dim_tipo_parto=spark.createDataFrame([(1, "a\tb\\c", "x\ny\r", "")], tables.DIM_TIPO_PARTO_SCHEMA),
    )


FACTS = [(1, 2016, 1, 7, 1, 10), (2, 2016, 1, 3, 1, None), (3, None, 2, 99, 1, 5), (4, 2016, 2, 5, 1, -2)]


def test_repair_points_the_fact_at_the_row_that_stays(spark):
    target = tempfile.mkdtemp(prefix="repair-")
    broken = star(spark, FACTS)
    with pytest.raises(ValueError, match="dim_madre"):
        key_repair.refuse_repeated_keys(broken)
    fixed = key_repair.write_repaired(spark, broken, target)
    assert {tuple(r) for r in fixed.fact.collect()} == {(1, 2016, 1, 3, 1, 10), (2, 2016, 1, 3, 1, None), (3, None, 2, 99, 1, 5), (4, 2016, 2, 5, 1, -2)}
    # The merged profile has conflicting flags; incomplete profiles can't be looked up and stay.
    assert {(r["madre_key"], r["is_adolescente"]) for r in fixed.dim_madre.collect()} == {(3, False), (4, True), (5, True)}
    assert [tuple(r) for r in spark.read.parquet(os.path.join(target, "key_replacements")).collect()] == [("dim_madre", 7, 3)]
    again = key_repair.repair_keys(fixed)
    assert again.replacements.count() == 0
    assert sorted(map(str, again.star.fact.collect())) == sorted(map(str, fixed.fact.collect()))


def test_export_escapes_text_and_sets_refused_rows_aside(spark):
    target = tempfile.mkdtemp(prefix="postgres-")
    lines = {(r["table_name"], r["clave"]): r["linea"] for r in postgres_files.export_files(spark, star(spark, FACTS), target).collect()}
    assert lines["dim_tipo_parto", 1] == "1\ta\\tb\\\\c\tx\\ny\\r\t"
    assert lines["dim_estado", 1] == "1\t\\N\tUno\t\\N\tCentro\tcentro"
    assert lines["dim_madre", 3] == "3\t\\N\t15-19\tt\tPrimaria\t1\tCasada"
    assert {k[1]: v for k, v in lines.items() if k[0] == "fact_nacimientos"} == {
        1: "1\t2016\t1\t7\t1\t10", 2: "2\t2016\t1\t3\t1\t0", 4: "4\t2016\t2\t5\t1\t-2",
    }
    assert [r["nacimiento_id"] for r in spark.read.parquet(os.path.join(target, "refused_facts")).collect()] == [3]
    create = open(os.path.join(target, "create.sql"), encoding="utf-8").read()
    assert create.index("dim_madre (") < create.index("fact_nacimientos (") and "REFERENCES nacimientos_dwh.dim_madre" in create
    load = open(os.path.join(target, "load.sql"), encoding="utf-8").read()
    assert load.index("dim_tipo_parto FROM") < load.index("fact_nacimientos FROM")


def test_registering_again_follows_the_stored_fact(spark):
    target, other = tempfile.mkdtemp(prefix="catalog-"), tempfile.mkdtemp(prefix="catalog-")
    database = "starmart_follow_dwh"
    stored = star(spark, FACTS)
    for name in warehouse.STAR_TABLES[:-1]:
        warehouse.write_dimension(stored.tables()[name], os.path.join(target, name))
    warehouse.write_fact(stored.fact, os.path.join(target, "fact_nacimientos"))
    warehouse.register_warehouse(spark, target, database)
    spark.range(3).write.saveAsTable(f"{database}.notes")
    # The next load has another year and no longer the first one.
    warehouse.write_fact(spark.createDataFrame([(1, 2017, 1, 3, 1, 8)], tables.FACT_SCHEMA), os.path.join(target, "fact_nacimientos"))
    names = {r["tableName"] for r in warehouse.register_warehouse(spark, target, database).collect()}
    assert names == {*warehouse.STAR_TABLES, "notes"} and spark.table(f"{database}.notes").count() == 3
    described = {r["table_name"]: (r["filas"], r["nacimientos"]) for r in warehouse.describe_tables(spark, database).collect()}
    assert described["fact_nacimientos"] == (1, 8) and described["dim_madre"] == (4, None)
    with pytest.raises(ValueError, match="another folder"):
        warehouse.register_warehouse(spark, other, database)
