"""Incremental loading: apply newly arrived feed files year by year.

State kept under the warehouse folder:

* ``loaded_files``: the lote_ids already applied, each with its run's name
  (written last in a run, so a run that stops early is simply repeated);
* ``loaded_cells``: per run the births of its files' lines, summed to the
  fact's natural values; cells of a run that no file names are left out;
* the four dimensions and the fact (partitioned by ``fecha_key``);
* ``contradicted_profiles``: keys of stored mother profiles whose teen flag
  later lines contradict, so that no profile is ever stored twice;
* ``run_journal``: what each named run added to each year.

A run takes the next manifest files in arrival order, appends their lines,
adds new dimension members with keys above the current maximum (existing
keys never change), and recomputes only the fact partitions of the years
its lines touch, from the cells of all applied lines of those years, late
registrations included.  Only touched partitions are overwritten
(dynamic partition overwrite).
"""

from __future__ import annotations

import hashlib
import math
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.keys import consecutive_ids, small_side
from starmart.plans.conform import FEED_CONFORM_SQL, accepted, conform_lines, enrich_state, without_copies
from starmart.plans.warehouse import (
    DELIVERY_NATURAL_KEY,
    FACT_KEYS,
    MOTHER_NATURAL_KEY,
    ReducedFeed,
    build_dim_fecha,
    default_target,
    read_fact,
    reduce_for_load,
    resolve_keys,
)
from starmart.session import cut_lineage, in_one_file, scratch_path
from starmart.sources.tables import (
    DIM_ESTADO_SCHEMA,
    DIM_FECHA_SCHEMA,
    DIM_MADRE_SCHEMA,
    DIM_TIPO_PARTO_SCHEMA,
    FACT_SCHEMA,
    read_feed,
    read_table,
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


CELL = ["anio", "estado", *MOTHER_NATURAL_KEY, "tipo_parto"]
CELL_SCHEMA = f"anio int, {', '.join(f'{c} string' for c in CELL[1:])}, total_nacimientos bigint, carga string"
JOURNAL_SCHEMA = (
    "corrida int, anio int, archivos bigint, lineas bigint, nacimientos_antes bigint, nacimientos_despues bigint"
)


class IncrementalWarehouse:
    """A births warehouse folder that is loaded file by file."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def path(self, name: str) -> str:
        return posixpath.join(self.target, name)

    # ---- state
    def applied_files(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path("loaded_files"), "lote_id bigint, carga string")

    def loaded_cells(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path("loaded_cells"), CELL_SCHEMA)

    def dims(self) -> dict[str, DataFrame]:
        return {
            "dim_fecha": _read_or_empty(self.spark, self.path("dim_fecha"), DIM_FECHA_SCHEMA),
            "dim_estado": _read_or_empty(self.spark, self.path("dim_estado"), DIM_ESTADO_SCHEMA),
            "dim_madre": self._mothers(),
            "dim_tipo_parto": _read_or_empty(self.spark, self.path("dim_tipo_parto"), DIM_TIPO_PARTO_SCHEMA),
        }

    def _mothers(self) -> DataFrame:
        """Mother profiles; the teen flag of contradicted ones is false."""
        stored = _read_or_empty(self.spark, self.path("dim_madre"), DIM_MADRE_SCHEMA)
        contradicted = _read_or_empty(self.spark, self.path("contradicted_profiles"), "madre_key int").distinct()
        flag = F.col("is_adolescente") & F.col("contradicted").isNull()
        marked = stored.join(contradicted.withColumn("contradicted", F.lit(True)), "madre_key", "left")
        return marked.withColumn("is_adolescente", flag).select(*stored.columns)

    def journal(self) -> DataFrame:
        """Per run and year: files and lines added, and the year's births before and after."""
        stored = _read_or_empty(self.spark, self.path("run_journal"), JOURNAL_SCHEMA)
        return stored.select(*[c.split()[0] for c in JOURNAL_SCHEMA.split(", ")])

    def fact(self) -> DataFrame:
        path = self.path("fact_nacimientos")
        return read_fact(self.spark, path) if _exists(self.spark, path) else self.spark.createDataFrame([], FACT_SCHEMA)

    # ---- one run
    def pending_files(self, batches: DataFrame) -> DataFrame:
        """Manifest files not applied yet, with their position in arrival order."""
        pending = batches.join(self.applied_files(), "lote_id", "left_anti")
        order = Window.orderBy("recibido_en", "lote_id")  # one row per file: a manifest-sized window
        return pending.select("lote_id", F.row_number().over(order).alias("_orden"))

    def apply(self, raw: DataFrame, batches: DataFrame, catalog: DataFrame, max_files: int | None = None, run: int | None = None) -> int:
        """Apply the next ``max_files`` files (all pending when None); return how many.

        With ``run``, a number of its own, the run is entered in the journal.
        """
        pending = self.pending_files(batches)
        if max_files is not None:
            pending = pending.where(F.col("_orden") <= max_files)
        run_files = cut_lineage(pending.select("lote_id"))
        n_files = run_files.count()
        if n_files == 0:
            return 0
        received = raw.join(small_side(run_files), "lote_id", "left_semi")
        # Lines are read once and summed on the way; all that follows works on the sums.
        new = reduce_for_load(without_copies(received, conform_lines(received)))
        new_cells = accepted(new.cells)
        load = uuid.uuid4().hex
        summed = new_cells.groupBy(*CELL).agg(F.sum("total_nacimientos").alias("total_nacimientos"))
        summed.withColumn("carga", F.lit(load)).write.mode("append").parquet(self.path("loaded_cells"))

        dims = self._extend_dimensions(new, catalog)
        cells = self._cells_of_years(new_cells.select("anio").distinct(), load)
        self._rebuild_years(cells, dims)
        if run is not None:
            files = accepted(conform_lines(received)).select("anio", "lote_id").distinct().groupBy("anio").agg(F.count("*").alias("archivos"))
            lines = new_cells.groupBy("anio").agg(F.sum("lineas").alias("lineas"))
            self._record(run, cells, files.join(lines, "anio"))
        run_files.withColumn("carga", F.lit(load)).write.mode("append").parquet(self.path("loaded_files"))
        return n_files

    def _extend_dimensions(self, new: ReducedFeed, catalog: DataFrame) -> dict[str, DataFrame]:
        """Append new members, and profiles whose teen flag the new lines contradict; nothing stored is rewritten."""
        current = self.dims()
        fechas = build_dim_fecha(new.cells).join(current["dim_fecha"].select("fecha_key"), "fecha_key", "left_anti")
        names = (
            new.cells.select(F.col("estado").alias("nombre_estado"))
            .where(F.col("nombre_estado").isNotNull() & (F.col("nombre_estado") != "")).distinct()
            .join(current["dim_estado"].select("nombre_estado"), "nombre_estado", "left_anti")
        )
        estados = _append_keys(
            enrich_state(names, catalog, "nombre_estado"), ["nombre_estado"], "estado_key", current["dim_estado"]
        ).select(*[c.split()[0] for c in DIM_ESTADO_SCHEMA.split(", ")])
        profiles = new.cells.groupBy(*MOTHER_NATURAL_KEY).agg(
            F.bool_and("is_adolescente").alias("is_adolescente"), F.min("nivel_escolar").alias("nivel_escolar")
        )
        added = profiles.join(current["dim_madre"].select(*MOTHER_NATURAL_KEY), MOTHER_NATURAL_KEY, "left_anti")
        contradicted = current["dim_madre"].where("is_adolescente").join(
            profiles.where("not is_adolescente").select(*MOTHER_NATURAL_KEY), MOTHER_NATURAL_KEY, "left_semi"
        ).select("madre_key")
        madres = (
            _append_keys(added, MOTHER_NATURAL_KEY, "madre_key", current["dim_madre"])
            .withColumn("edad_madre", F.lit(None).cast("int"))
            .select(*[c.split()[0] for c in DIM_MADRE_SCHEMA.split(", ")])
        )
        triples = new.deliveries.join(
            current["dim_tipo_parto"].select(*DELIVERY_NATURAL_KEY), DELIVERY_NATURAL_KEY, "left_anti"
        )
        partos = _append_keys(triples, DELIVERY_NATURAL_KEY, "tipo_parto_key", current["dim_tipo_parto"]).select(
            *[c.split()[0] for c in DIM_TIPO_PARTO_SCHEMA.split(", ")]
        )
        added_rows = {
            "dim_fecha": fechas, "dim_estado": estados, "dim_madre": madres, "dim_tipo_parto": partos,
            "contradicted_profiles": contradicted,
        }
        for name, df in added_rows.items():
            in_one_file(df).write.mode("append").parquet(self.path(name))
        return self.dims()

    def _cells_of_years(self, years: DataFrame, load: str) -> DataFrame:
        """Cells of ``years`` from all finished runs and from the run ``load``, whose cells are marked ``is_new``.

        A run that stopped may have left cells, which no later run counts.
        """
        finished = self.applied_files().select("carga", F.lit(False).alias("is_new")).distinct()
        loads = finished.union(self.spark.range(1).select(F.lit(load), F.lit(True)))
        return self.loaded_cells().join(small_side(years), "anio", "left_semi").join(small_side(loads), "carga")

    def _record(self, run: int, cells: DataFrame, added: DataFrame) -> None:
        """Enter a run in the journal, in place of what an earlier try of it entered.

        ``added`` has the files and lines that the run brought to each year.
        Births before the run are summed from its years' earlier cells, not
        read from the fact, which such a try may have rebuilt already.
        """
        before = F.when(~F.col("is_new"), F.col("total_nacimientos"))
        years = added.join(cells.groupBy("anio").agg(F.coalesce(F.sum(before), F.lit(0)).alias("nacimientos_antes")), "anio")
        after = self.fact().groupBy(F.col("fecha_key").alias("anio")).agg(F.sum("total_nacimientos").alias("nacimientos_despues"))
        (
            in_one_file(years.join(after, "anio").withColumn("corrida", F.lit(run)))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("corrida").parquet(self.path("run_journal"))
        )

    def _rebuild_years(self, cells: DataFrame, dims: dict[str, DataFrame]) -> None:
        keyed = resolve_keys(cells, dims["dim_estado"], dims["dim_madre"], dims["dim_tipo_parto"])
        summed = keyed.groupBy(*FACT_KEYS).agg(F.sum("total_nacimientos").alias("total_nacimientos"))
        base = _max_key(self.fact(), "nacimiento_id")
        numbered = consecutive_ids(summed, FACT_KEYS, "_n")
        rows = numbered.select(
            (F.col("_n") + F.lit(base)).cast("long").alias("nacimiento_id"),
            *[F.col(k).cast("int").alias(k) for k in FACT_KEYS],
            F.col("total_nacimientos").cast("long").alias("total_nacimientos"),
        )
        (
            rows.repartition("fecha_key").sortWithinPartitions(*FACT_KEYS)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("fecha_key").parquet(self.path("fact_nacimientos"))
        )

    # ---- result
    def births_by_natural_key(self) -> DataFrame:
        """The fact joined to its dimensions, summed per natural values."""
        dims = self.dims()
        fact = self.fact()
        joined = (
            fact.join(small_side(dims["dim_fecha"]), "fecha_key")
            .join(small_side(dims["dim_estado"]), "estado_key")
            .join(small_side(dims["dim_madre"].select("madre_key", *MOTHER_NATURAL_KEY)), "madre_key")
            .join(small_side(dims["dim_tipo_parto"].select("tipo_parto_key", "tipo_parto")), "tipo_parto_key")
        )
        return joined.groupBy("anio", "nombre_estado", *MOTHER_NATURAL_KEY, "tipo_parto").agg(
            F.sum("total_nacimientos").cast("long").alias("total_nacimientos")
        )


def _append_keys(new_rows: DataFrame, order: list[str], key: str, existing: DataFrame) -> DataFrame:
    """Number new members after the current largest key, in byte order of ``order``."""
    base = _max_key(existing, key)
    numbered = consecutive_ids(new_rows, order, "_n")
    return numbered.withColumn(key, (F.col("_n") + F.lit(base)).cast("int")).drop("_n")


def _max_key(df: DataFrame, key: str) -> int:
    """The largest key in use (0 for an empty table): one scalar aggregate."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).first()[0]



def _warehouse_for(spark: SparkSession, folder: str, name: str) -> IncrementalWarehouse:
    """The session's warehouse ``name`` for feeds of ``folder``; calling again finds its state."""
    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return IncrementalWarehouse(spark, posixpath.join(default_target(spark, name), tag))


def incremental_year_load(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Apply ``folder``'s manifest files in ``runs`` separate runs; return births by natural key.

    The warehouse folder is named after the source folder, so calling
    again resumes (or, when everything is applied, just reports).
    """
    wh = _warehouse_for(spark, folder, "nacimientos_incremental")
    raw = read_feed(spark, folder)
    batches = read_table(spark, folder, "feed_batches")
    catalog = read_table(spark, folder, "state_catalog")
    per_run = max(1, math.ceil(batches.count() / runs))
    while wh.apply(raw, batches, catalog, max_files=per_run):
        pass
    return wh.births_by_natural_key()


def apply_by_arrival_year(wh: IncrementalWarehouse, raw: DataFrame, batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply all files in one run per calendar year (UTC) they arrived in, oldest first; return the journal.

    A year whose files are all applied is skipped, so a stopped load goes on where it was.
    The lines still to apply are first dealt out by year of arrival, so that each run reads its own alone.
    """
    arrival = F.year(F.to_utc_timestamp("recibido_en", F.current_timezone()))
    waiting = cut_lineage(batches.withColumn("arrival", arrival).join(wh.applied_files(), "lote_id", "left_anti").select(*batches.columns, "arrival"))
    years = [r["arrival"] for r in waiting.select("arrival").distinct().orderBy("arrival").collect()]  # one row per calendar year
    if years:
        dealt = raw.join(small_side(waiting.select("lote_id", "arrival")), "lote_id").select(*raw.columns, "arrival")
        path = scratch_path(wh.spark, "arrivals")
        dealt.write.partitionBy("arrival").parquet(path)
        lines = wh.spark.read.schema(dealt.schema).parquet(path)
    for year in years:
        of_year = F.col("arrival") == year
        wh.apply(lines.where(of_year).drop("arrival"), waiting.where(of_year), catalog, run=year)
    return wh.journal()


def fact_year_rebuild_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``folder``'s files by year of arrival; return what each run changed in each year of the fact."""
    wh = _warehouse_for(spark, folder, "nacimientos_por_llegada")
    raw, batches = read_feed(spark, folder), read_table(spark, folder, "feed_batches")
    return apply_by_arrival_year(wh, raw, batches, read_table(spark, folder, "state_catalog"))


FACT_YEAR_REBUILD_AUDIT_SQL = f"""
WITH c AS ({FEED_CONFORM_SQL}),
a AS (SELECT CAST(year(recibido_en) AS INTEGER) AS corrida, anio, COUNT(DISTINCT c.lote_id) AS archivos, COUNT(*) AS lineas, SUM(total_nacimientos) AS n
      FROM c JOIN feed_batches b ON b.lote_id = c.lote_id
      WHERE anio IS NOT NULL AND estado IS NOT NULL AND estado <> '' GROUP BY ALL),
s AS (SELECT *, SUM(n) OVER (PARTITION BY anio ORDER BY corrida) AS despues FROM a)
SELECT corrida, anio, archivos, lineas, CAST(despues - n AS BIGINT) AS nacimientos_antes, CAST(despues AS BIGINT) AS nacimientos_despues FROM s
"""

# Expected result: fact_build over the lines of manifest files, keyed by natural values.
INCREMENTAL_YEAR_LOAD_SQL = """
WITH c AS (""" + FEED_CONFORM_SQL + """)
SELECT anio, estado AS nombre_estado, grupo_edad, escolaridad, estado_civil, tipo_parto,
       CAST(SUM(total_nacimientos) AS BIGINT) AS total_nacimientos
FROM c
WHERE lote_id IN (SELECT lote_id FROM feed_batches)
  AND anio IS NOT NULL AND estado IS NOT NULL AND estado <> ''
GROUP BY ALL
"""
