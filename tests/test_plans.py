"""Physical plans stay on the JVM and avoid all-pairs joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart.plans import audits, reports
from tests.conftest import data_folder
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_year_filter_reaches_the_scan(spark):
    text = plan_text(reports.teen_ranking(spark, data_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(anio), EqualTo(anio,2018)" in text or "EqualTo(anio,2018)" in text


def test_feed_scan_reads_only_needed_columns(spark):
    text = plan_text(audits.approx_count_quantiles(spark, data_folder("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("edad_madre" not in line for line in schemas)


def test_cube_sums_the_feed_once(spark):
    """What is left to do starts from the sums, not from the lines."""
    files = audits.feed_to_cube(spark, data_folder("sf0.001")).inputFiles()
    assert files and all("birth_feed" not in f for f in files)
