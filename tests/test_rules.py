"""Column rules and operators on small hand-built inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.numbers import percent_half_up, ratio_half_up, round_half_even
from starmart.functions.text import capitalize_first, strip_ws
from starmart.operators.keys import assert_unique, consecutive_ids, lookup_key
from starmart.plans import conform
from starmart.plans.conform import age_band, capitalized_label, education_label_and_level, teen_flag


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_removes_unicode_whitespace(spark):
    df = one_col(spark, ["　\t a b  ", " ", None, "x "])
    assert [r[0] for r in df.select(strip_ws("v")).collect()] == ["a b", "", None, "x"]


def test_strip_matches_python_whatever_the_ends(spark):
    values = ["a", "a b", "a\u00a0", "\u3000a", "\u00e9 ", "\u00e9", " \u00e9", "a\u00e9", "\u2003", "\x7f", "\x1fa", "~", "!", "a\t", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [tuple(r) for r in df.select("v", strip_ws("v")).collect()] == [(v, v.strip()) for v in values]


def test_capitalize_keeps_rest_lower(spark):
    df = one_col(spark, ["UNIÓN LIBRE", "natural / EUTÓCICO", None])
    got = [r[0] for r in df.select(capitalized_label("v")).collect()]
    assert got == ["Unión libre", "Natural / eutócico", "No especificado"]
    assert one_col(spark, ["áB"]).select(capitalize_first("v")).first()[0] == "Áb"


def test_education_recode(spark):
    df = one_col(spark, [" PRIMARIA ", "no especificado", " Posgrado", None, "Sin Escolaridad"])
    label, level = education_label_and_level("v")
    got = [tuple(r) for r in df.select(label, level).collect()]
    assert got == [("Primaria", 1), ("Secundaria", 2), ("Posgrado", 2), ("Secundaria", 2), ("Sin escolaridad", 0)]


def test_teen_flag_only_exact_spellings(spark):
    df = one_col(spark, ["TRUE", "1", "Yes", " true", "1.0", "t", None])
    assert [r[0] for r in df.select(teen_flag("v")).collect()] == [True, True, True, False, False, False, False]


def test_age_band(spark):
    df = one_col(spark, [14.9, 15.0, 19.9, 20.0, 35.0, 120.0, -1.0, None, float("nan"), -0.5], "double")
    band, teen = age_band("v")
    got = [tuple(r) for r in df.select(band, teen).collect()]
    assert [g[0] for g in got] == [
        "< 15", "15-19", "15-19", "20-24", "35+", "35+", "35+", "No especificado", "No especificado", "< 15",
    ]
    assert [g[1] for g in got] == [True, True, True, False, False, False, False, False, False, True]


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (-1, 8), (5, 0), (None, 3)], "a long, b long")
    got = [tuple(r) for r in df.select(percent_half_up("a", "b", 2), ratio_half_up("a", "b", 2)).collect()]
    assert got == [(14.38, 0.14), (12.5, 0.13), (-12.5, -0.13), (None, None), (None, None)]


def test_half_even_on_stored_double(spark):
    df = one_col(spark, [0.125, 1.015, 2.5], "double")
    assert [r[0] for r in df.select(round_half_even("v", 2)).collect()] == [0.12, 1.01, 2.5]


@pytest.mark.parametrize("partitions", [1, 7])
def test_consecutive_ids_match_row_number(spark, partitions):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", None, "ñ"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k1 int, k2 string, id int").repartition(partitions)
    got = consecutive_ids(df, ["k1", "k2", "id"], "n").select("id", "n")
    w = Window.orderBy(F.col("k1").asc_nulls_first(), F.col("k2").asc_nulls_first(), "id")
    expected = df.select("id", F.row_number().over(w).cast("long").alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_lookup_key_unique_raises_on_repeated_natural_key(spark):
    dim = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "k int, name string")
    with pytest.raises(ValueError):
        assert_unique(dim, ["name"], "test dimension")
    lines = spark.createDataFrame([("x",), ("y",), ("z",), (None,)], "name string")
    got = {(r["name"], r["k"]) for r in lookup_key(lines, dim, ["name"], "k").collect()}
    assert got == {("x", 1), ("y", 3), ("z", None), (None, None)}


def test_consecutive_ids_large_path_matches_row_number(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([None, 1, 2]), rnd.choice(["a", "b", None]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k1 int, k2 string, id int").repartition(5)
    got = consecutive_ids(df, ["k1", "k2", "id"], "n", single_task_rows=10).select("id", "n")
    w = Window.orderBy(F.col("k1").asc_nulls_first(), F.col("k2").asc_nulls_first(), "id")
    expected = df.select("id", F.row_number().over(w).cast("long").alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_size_check_is_redone_when_a_table_is_rewritten(spark, tmp_path):
    from starmart.operators.keys import fits_broadcast

    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    assert fits_broadcast(spark.read.parquet(path), 5)
    spark.range(10).write.mode("overwrite").parquet(path)
    assert not fits_broadcast(spark.read.parquet(path), 5)


def test_parse_truncates_long_fractions_toward_zero(spark):
    from starmart.functions.numbers import parse_truncated

    df = one_col(spark, ["12.999999999999", "-3.9", " 2016.0 ", "NaN", "1e3", "s/d"])
    assert [r[0] for r in df.select(parse_truncated("v")).collect()] == [12, -3, 2016, None, 1000, None]


def test_files_with_repeats_counts_marks_not_lines(spark):
    """Lines of every file are counted by 64 neighbouring numbers; only file 2, 4 and 5 repeat one."""
    rows = [(1, i) for i in range(1, 300)] + [(2, i) for i in range(1, 200)] + [(2, 64), (3, 63), (3, 127), (4, 2**31 - 1), (4, 2**31 - 1), (5, -1), (5, -1), (6, -1), (6, 63)]
    feed = spark.createDataFrame(rows, "lote_id long, fila int")
    found = conform.files_with_repeats(feed)
    assert sorted(r["lote_id"] for r in found.collect()) == [2, 4, 5]
    assert not re.search(r"hashpartitioning\(lote_id#\d+L, fila#", found._jdf.queryExecution().executedPlan().toString())
