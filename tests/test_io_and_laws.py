"""Sources, sinks, streaming restarts, the whole load, and the laws between jobs."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import audits, conform, dashboard, incremental, reports, warehouse
from starmart.sources import csv_feed
from starmart.sources.tables import read_feed, read_star, read_table
from starmart.streaming import feed_stream
from tests.conftest import data_folder

SMALL = "sf0.001"


def total(df, col="total_nacimientos"):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_rejects_plus_fact_equal_feed(spark):
    folder = data_folder("odd")
    feed = conform.feed_conform(spark, folder)
    assert total(conform.feed_rejects(spark, folder)) + total(warehouse.fact_build(spark, folder)) == total(feed)


def test_full_grain_sums_back_to_declared_grain(spark):
    folder = data_folder(SMALL)
    full = warehouse.fact_build_full_grain(spark, folder)
    dims = warehouse.dim_delivery_build(spark, folder)
    first_key = dims.groupBy("tipo_parto").agg(F.min("tipo_parto_key").alias("k"))
    mapped = full.join(dims.select("tipo_parto_key", "tipo_parto"), "tipo_parto_key").join(first_key, "tipo_parto")
    keys = ["fecha_key", "estado_key", "madre_key"]
    got = mapped.groupBy(*keys, F.col("k").alias("tipo_parto_key")).agg(F.sum("total_nacimientos").alias("t"))
    want = warehouse.fact_build(spark, folder).select(*keys, "tipo_parto_key", F.col("total_nacimientos").alias("t"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rooted_hierarchy_adds_up(spark):
    rows = reports.geo_hierarchy_rooted(spark, data_folder(SMALL)).collect()
    regions = [r for r in rows if r["nivel"] == "region"]
    root = [r for r in rows if r["nivel"] == "pais"][0]
    assert root["nacimientos_totales"] == sum(r["nacimientos_totales"] for r in regions)
    for reg in regions:
        states = [r for r in rows if r["nivel"] == "estado" and r["padre"] == reg["nombre"]]
        assert reg["nacimientos_totales"] == sum(s["nacimientos_totales"] for s in states)


def test_age_shares_add_to_100(spark):
    shares = dashboard.age_share_by_year(spark, data_folder(SMALL))
    for r in shares.groupBy("anio").agg(F.sum("pct").alias("s")).collect():
        assert r["s"] == pytest.approx(100.0)


def test_feed_cube_equals_cube_of_built_star(spark):
    folder = data_folder("odd")
    built = warehouse.build_star(conform.feed_conform(spark, folder), read_table(spark, folder, "state_catalog"))
    cube = dashboard.profile_cube_of(built.star)
    direct = audits.feed_to_cube(spark, folder)
    assert cube.exceptAll(direct).count() == 0 and direct.exceptAll(cube).count() == 0


def test_approx_profile_within_five_percent(spark):
    folder = data_folder("odd")
    exact = {r["columna"]: r["distintos"] for r in audits.feed_column_profile(spark, folder).collect()}
    for r in audits.approx_feed_profile(spark, folder).collect():
        assert abs(r["distintos_aprox"] - exact[r["columna"]]) <= 0.05 * exact[r["columna"]]


def test_quantiles_within_rank_tolerance(spark):
    folder = data_folder(SMALL)
    lines = conform.accepted(conform.feed_conform(spark, folder)).where(F.col("total_nacimientos") > 0)
    counts = {}
    for r in lines.select("estado", "total_nacimientos").collect():
        counts.setdefault(r[0], []).append(r[1])
    for r in audits.approx_count_quantiles(spark, folder).collect():
        values = sorted(counts[r["estado"]])
        n = len(values)
        assert r["lineas"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"])]:
            target = -(-int(q * n * 1000) // 1000) if q * n != int(q * n) else int(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_quantiles_of_many_lines_are_the_values_at_their_ranks(spark):
    births = (F.col("id") * 7919 % 200_003).alias("total_nacimientos")  # each of 1 to 200,002 once, in mixed order
    lines = spark.range(1, 200_003).select(F.lit(2015).alias("anio"), F.lit("Oaxaca").alias("estado"), births)
    assert [tuple(r) for r in audits.count_quantiles(lines).collect()] == [("Oaxaca", 200_002, 100_001, 180_002)]


def test_stream_restart_neither_loses_nor_doubles(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    raw = read_feed(spark, data_folder(SMALL))
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.parquet(os.path.join(src, "part1"))
    landing = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "landing")
    ckpt = os.path.join(tempfile.mkdtemp(prefix="stream-ckpt-"), "c")
    feed_stream.start_landing(feed_stream.read_feed_stream(spark, src + "/part1"), landing, ckpt).awaitTermination()
    # Second delivery: the other half plus a repeat of the first (re-ingested lines).
    halves[1].unionByName(halves[0]).write.parquet(os.path.join(src, "part1", "again"))
    stream = spark.readStream.schema(raw.schema).option("recursiveFileLookup", "true").parquet(src + "/part1")
    feed_stream.start_landing(stream, landing, ckpt).awaitTermination()
    got = spark.read.parquet(landing)
    want = conform.feed_conform(spark, data_folder(SMALL))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_csv_headers_bom_and_optional_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up delivered file: a byte-order mark, accented and spaced headers, no place column.
    with open(os.path.join(folder, "7.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write(' Año ,Nombre Estado,Grupo Edad,Is Adolescente,Escolaridad,Civil,Tipo Parto,Institución,Total\n')
        fh.write('2016.0, Altamesa ,15-19,True,"Media superior",CASADA,Cesárea,NA,12\n')
        fh.write('NA,Altamesa,20-24,0," PRIMARIA ",soltera,"Natural / Eutócico",IMSS,\n')
    rows = conform.conform_feed(csv_feed.read_feed_csv(spark, folder)).orderBy("fila").collect()
    assert [(r["lote_id"], r["fila"], r["anio"], r["estado"], r["lugar_parto"], r["institucion"]) for r in rows] == [
        (7, 1, 2016, "Altamesa", "Hospital", "No especificado"), (7, 2, None, "Altamesa", "Hospital", "IMSS"),
    ]
    assert [r["total_nacimientos"] for r in rows] == [12, 0]
    assert [r["estado_civil"] for r in rows] == ["Casada", "Soltera"]


def test_csv_missing_required_column_names_it(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up delivered file without any births-count column.
    with open(os.path.join(folder, "8.csv"), "w", encoding="utf-8") as fh:
        fh.write("anio,estado,grupo_edad,is_adolescente,escolaridad,estado_civil,tipo_parto\n2016,X,20-24,0,a,b,c\n")
    with pytest.raises(ValueError, match="total_nacimientos"):
        csv_feed.read_feed_csv(spark, folder)


def test_failed_load_raises_with_its_report_and_writes_nothing(spark):
    catalog = read_table(spark, data_folder(SMALL), "state_catalog")
    # Made-up feed whose only line has a negative count: the load must not write.
    bad = spark.createDataFrame(
        [(1, 1, "2016", "Altamesa", None, "20-24", "0", "Primaria", "1", "Casada", "Cesárea", "IMSS", "Hospital", "-3")],
        read_feed(spark, data_folder(SMALL)).schema,
    )
    fresh = os.path.join(tempfile.mkdtemp(prefix="load-"), "dwh")
    with pytest.raises(warehouse.LoadCheckFailed, match="negative_counts") as failed:
        warehouse.run_load(spark, bad, catalog, fresh)
    assert {r["check_name"]: r["observed"] for r in failed.value.report.collect()} == {
        "null_keys": 0, "negative_counts": 1, "state_coverage": 1,
    }
    assert not os.path.exists(fresh)


def test_incremental_runs_converge_to_one_shot(spark):
    folder = data_folder(SMALL)
    wh = incremental.IncrementalWarehouse(spark, os.path.join(tempfile.mkdtemp(prefix="inc-"), "w"))
    raw, batches = read_feed(spark, folder), read_table(spark, folder, "feed_batches")
    catalog = read_table(spark, folder, "state_catalog")
    keys_before = None
    while wh.apply(raw, batches, catalog, max_files=1):
        dims = wh.dims()["dim_estado"].select("estado_key", "nombre_estado").collect()
        if keys_before is not None:
            assert set(keys_before) <= set(dims)
        keys_before = dims
    assert wh.apply(raw, batches, catalog) == 0
    assert total(wh.births_by_natural_key()) == total(
        conform.accepted(conform.feed_conform(spark, folder)).join(batches.select("lote_id"), "lote_id", "left_semi")
    )


def test_dimension_is_one_file_whose_writer_computes_no_other_partition(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="one-file-"), "dim")
    warehouse.write_dimension(spark.range(0, 80, 1, 8).select(F.spark_partition_id().alias("computed_in")), path)
    stored = spark.read.parquet(path)
    assert len(stored.inputFiles()) == 1
    assert {r["computed_in"] for r in stored.collect()} == set(range(8))


def test_written_star_registers_in_catalog(spark):
    folder = data_folder(SMALL)
    target = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "dwh")
    star = read_star(spark, folder)
    for name, df in star.tables().items():
        if name == "fact_nacimientos":
            warehouse.write_fact(df, os.path.join(target, name))
        else:
            warehouse.write_dimension(df, os.path.join(target, name))
    names = {r["tableName"] for r in warehouse.register_warehouse(spark, target, "starmart_test_dwh").collect()}
    assert names == set(warehouse.STAR_TABLES)
    assert spark.table("starmart_test_dwh.fact_nacimientos").count() == star.fact.count()


def test_zone_follows_region(spark):
    from starmart.functions.text import zone_from_region

    df = spark.createDataFrame([("Sur-Sureste",), ("Centro",), ("Norte",)], "r string")
    assert [r[0] for r in df.select(zone_from_region("r")).collect()] == ["sur", "centro", "norte"]


def test_load_on_clean_feed_writes_and_rewrites_identically(spark):
    folder = data_folder(SMALL)
    # The feed without its negative counts, so every error check passes.
    raw = read_feed(spark, folder).where(F.coalesce(conform.count_value("total_nacimientos") >= 0, F.lit(True)))
    catalog = read_table(spark, folder, "state_catalog")
    target = os.path.join(tempfile.mkdtemp(prefix="load-"), "dwh")
    report = {r["check_name"]: r for r in warehouse.run_load(spark, raw, catalog, target).collect()}
    assert report["negative_counts"]["passed"] and report["null_keys"]["passed"]
    assert any(p.startswith("fecha_key=") for p in os.listdir(os.path.join(target, "fact_nacimientos")))
    first = {n: sorted(df.collect()) for n, df in warehouse.read_written_star(spark, target).tables().items()}
    warehouse.run_load(spark, raw, catalog, target)
    second = {n: sorted(df.collect()) for n, df in warehouse.read_written_star(spark, target).tables().items()}
    assert first == second
    built = warehouse.build_star(conform.conform_feed(raw), catalog).star.fact
    assert total(built) == total(warehouse.read_written_star(spark, target).fact)
    rejects = spark.read.parquet(os.path.join(target, "feed_rejects"))
    assert total(rejects) + total(built) == total(conform.conform_feed(raw))


def test_csv_line_numbers_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up delivered file, long enough to be split across many tasks.
    with open(os.path.join(folder, "9.csv"), "w", encoding="utf-8-sig") as fh:
        fh.write("anio,estado,grupo_edad,is_adolescente,escolaridad,estado_civil,tipo_parto,total_nacimientos\n")
        for i in range(1, 3001):
            fh.write(f"2016,Altamesa,20-24,0,Primaria,Casada,Cesárea,{i}\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = csv_feed.read_feed_csv(spark, folder).select("fila", "total_nacimientos").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r["fila"], int(r["total_nacimientos"])) for r in rows) == [(i, i) for i in range(1, 3001)]


def test_dashboard_refresh_equals_the_separate_charts(spark):
    folder = data_folder(SMALL)
    refresh = dashboard.dashboard_refresh(spark, folder)

    def part(name):
        return sorted(tuple(r)[1:] for r in refresh.where(F.col("conjunto") == name).collect())

    kpi = dashboard.dashboard_kpis(spark, folder).first()
    assert part("kpis") == sorted(
        (k, None, kpi["total_nac"], kpi["total_nac"], kpi[k]) for k in ["pct_adol", "pct_media_sup", "pct_soltera"]
    )
    ages = dashboard.age_share_by_year(spark, folder).collect()
    assert part("edad_por_anio") == sorted(
        (str(r["anio"]), r["grupo_edad"], r["nacimientos"], r["total"], r["pct"]) for r in ages
    )
    teen = dashboard.teen_rate_by_state_year(spark, folder).collect()
    assert part("tasa_adolescente") == sorted(
        (r["nombre_estado"], str(r["anio"]), r["adolescentes"], r["total"], r["pct_adol"]) for r in teen
    )
    civil = dashboard.marital_share_by_period(spark, folder).collect()
    assert part("civil_por_periodo") == sorted(
        (f"{r['region']} / {r['periodo']}", r["estado_civil"], r["nacimientos"], r["total"], r["pct"]) for r in civil
    )


def test_stream_totals_across_restart_count_each_line_once(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    raw = read_feed(spark, data_folder(SMALL))
    first, second = raw.randomSplit([0.5, 0.5], seed=5)
    first.write.parquet(os.path.join(src, "a"))
    out = os.path.join(tempfile.mkdtemp(prefix="stream-out-"), "totals")
    ckpt = os.path.join(tempfile.mkdtemp(prefix="stream-ckpt-"), "c")

    def run():
        stream = spark.readStream.schema(raw.schema).option("recursiveFileLookup", "true").parquet(src)
        feed_stream.start_yearly_totals(stream, out, ckpt).awaitTermination()

    run()
    # A later delivery: the rest of the lines plus a second copy of the first delivery.
    second.unionByName(first).write.parquet(os.path.join(src, "b"))
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = (
        conform.accepted(conform.feed_conform(spark, data_folder(SMALL)))
        .groupBy("anio", "estado")
        .agg(F.sum("total_nacimientos").alias("t"), F.count(F.lit(1)).alias("n"))
    )
    assert got == sorted(tuple(r) for r in want.collect())


def test_conform_with_repeated_files_joined_as_a_table(spark, monkeypatch):
    from tests.compare import assert_same
    from tests.conftest import duck_over

    monkeypatch.setattr(conform, "REPEATED_FILES_LIST_MAX", 0)
    folder = data_folder("odd")
    assert_same(conform.feed_conform(spark, folder), duck_over(folder), conform.FEED_CONFORM_SQL)


def test_catalog_registration_is_idempotent(spark):
    folder = data_folder(SMALL)
    target = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "dwh")
    for name, df in read_star(spark, folder).tables().items():
        if name == "fact_nacimientos":
            warehouse.write_fact(df, os.path.join(target, name))
        else:
            warehouse.write_dimension(df, os.path.join(target, name))
    first = warehouse.register_warehouse(spark, target, "starmart_twice_dwh").count()
    second = warehouse.register_warehouse(spark, target, "starmart_twice_dwh").count()
    assert first == second == len(warehouse.STAR_TABLES)


def test_stream_reads_a_folder_of_part_files(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    read_feed(spark, data_folder(SMALL)).repartition(3).write.parquet(os.path.join(src, "birth_feed.parquet"))
    want = conform.feed_conform(spark, src)
    assert want.count() > 0
    assert feed_stream.feed_stream_load(spark, src).count() == want.count()


def test_csv_required_columns_may_follow_many_others(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "7.csv"), "w", encoding="utf-8-sig") as fh:
        names = [c for c in read_feed(spark, data_folder(SMALL)).columns if c not in ("lote_id", "fila")]
        fh.write(",".join([f"extra{i}" for i in range(90)] + names) + "\n" + ",".join(["x"] * 90 + [f"v{n}" for n in names]) + "\n")
    row = csv_feed.read_feed_csv(spark, folder).first()
    assert row["total_nacimientos"] == "vtotal_nacimientos" and row["anio"] == "vanio"


def test_csv_records_are_parsed_once(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "7.csv"), "w", encoding="utf-8") as fh:
        fh.write("anio,estado,edad_madre,grupo_edad,is_adolescente,escolaridad,nivel_escolar,estado_civil,tipo_parto,total\n")
        fh.write('2015,"Puebla, Puebla",20,20-24,NA,Primaria,1,"",Normal\n2016,Colima,,,,,,,,4\n')
    read = csv_feed.read_feed_csv(spark, folder)
    rows = read.orderBy("fila").select("estado", "is_adolescente", "estado_civil", "total_nacimientos").collect()
    assert [tuple(r) for r in rows] == [("Puebla, Puebla", None, None, None), ("Colima", None, None, "4")]
    plan = conform.conform_feed(read)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the records and for each use of the headers, not once for every column.
    assert 0 < plan.count("from_csv") < len(csv_feed.FEED_TEXT_COLUMNS)


def test_csv_values_may_span_lines_and_file_splits(spark):
    """Invented rows: quoted line breaks, blank lines inside and between records, and both line endings."""
    folder = tempfile.mkdtemp(prefix="csv-")
    places = ["Hogar", 'Casa "azul", piso 2\n\nsin número', "uno\ndos\ntres", "", "fin\n", ' "x" ', "cuatro\r\ncinco", "comas, y más"]
    header = ["anio", "estado", "edad_madre", "grupo_edad", "is_adolescente", "escolaridad", "nivel_escolar", "estado_civil", "tipo_parto", "lugar_parto", "total_nacimientos"]
    for name, end in (("3.csv", "\n"), ("4.csv", "\r\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8-sig", newline="") as fh:
            out = csv.writer(fh, lineterminator=end)
            out.writerow(header)
            for i in range(80):
                out.writerow([2015, "Llano", 20, "", "no", "Primaria", 1, "", "Vaginal", places[i % 8], i])
                if i % 30 == 7:
                    fh.write(end)
    expected = {(lote, i + 1, places[i % 8] or None, str(i)) for lote in (3, 4) for i in range(80)}
    for size in ("900", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = csv_feed.read_feed_csv(spark, folder).select("lote_id", "fila", "lugar_parto", "total_nacimientos").collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert len(rows) == 160
        assert {tuple(r) for r in rows} == expected


def test_csv_quote_that_never_ends_names_the_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "5.csv"), "w", encoding="utf-8") as fh:
        fh.write('anio,estado\n2015,"Llano\n2016,Sierra\n')
    with pytest.raises(ValueError, match="5.csv"):
        csv_feed.read_feed_csv(spark, folder)


def test_drifted_column_types_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    spark.sql("select 1 as fecha_key, '2015' as anio, 'x' as decada").write.parquet(os.path.join(folder, "dim_fecha.parquet"))
    with pytest.raises(ValueError, match="anio should be int, is string; periodo should be string, is missing"):
        read_table(spark, folder, "dim_fecha")
