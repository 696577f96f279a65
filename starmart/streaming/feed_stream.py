"""Streaming ingestion of delivered feed lines.

Both jobs read the landing folder as a file stream, conform each line with
the batch rules, and drop lines already seen with a stateful
``dropDuplicates`` on (lote_id, fila).  The de-duplication state, the
source offsets and the sink's commit log all live in the checkpoint, so a
stopped job resumes where it left off without losing or doubling lines.

Scale notes: the de-duplication state holds one small key per line ever
seen; on a cluster it is spread over the shuffle partitions, and a
RocksDB state store keeps it off the heap.  Late registrations are never
dropped: there is no watermark, because a file for an old year may arrive
years later and must still count.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.conform import CONFORMED_COLUMNS, FEED_CONFORM_SQL, accepted, conform_lines
from starmart.plans.warehouse import default_target
from starmart.session import stable_checkpoint_root
from starmart.sources.tables import FEED_SCHEMA


def read_feed_stream(
    spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The raw feed as an append-only stream of Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_folder_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed table of ``folder`` as a stream, be it one file or a folder of part files."""
    name = "birth_feed.parquet"
    table = posixpath.join(folder, name)
    files = spark.read.parquet(table).inputFiles()
    if any(posixpath.basename(f) != name for f in files):
        return read_feed_stream(spark, table)
    return read_feed_stream(spark, folder, name)  # a stream reads folders only


def conformed_unique_lines(stream: DataFrame) -> DataFrame:
    """Conformed lines, each (lote_id, fila) emitted once across all micro-batches."""
    return conform_lines(stream).dropDuplicates(["lote_id", "fila"])


def start_landing(stream: DataFrame, landing_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append conformed, de-duplicated lines to a Parquet landing table.

    The file sink commits each micro-batch atomically through its metadata
    log, so a restarted batch never leaves a line written twice.
    """
    writer = (
        conformed_unique_lines(stream).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(landing_path)


def start_yearly_totals(stream: DataFrame, target_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep running births and line counts per (occurrence year, state).

    Rejected lines (no year or state) are left out.  The totals are a
    small table (years x states); each micro-batch rewrites it whole from
    the aggregation state kept in the checkpoint.
    """
    totals = accepted(conformed_unique_lines(stream)).groupBy("anio", "estado").agg(
        F.sum("total_nacimientos").cast("long").alias("total_nacimientos"),
        F.count(F.lit(1)).cast("long").alias("lineas"),
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _source_tag(path: str) -> str:
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def feed_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``folder``'s feed into a landing table; return the table once caught up.

    The landing table and its checkpoint are named after the source
    folder, so running again resumes the same stream instead of starting
    over.
    """
    tag = _source_tag(folder)
    landing = posixpath.join(default_target(spark), f"feed_landing_{tag}")
    # One checkpoint per (source, landing table) pair.
    checkpoint = posixpath.join(stable_checkpoint_root(spark), "streams", f"feed_landing_{_source_tag(landing)}")
    query = start_landing(read_folder_feed(spark, folder), landing, checkpoint)
    query.awaitTermination()
    return spark.read.schema(conformed_schema(spark)).parquet(landing)


def stream_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running births per occurrence year and state over ``folder``'s streamed feed."""
    tag = _source_tag(folder)
    target = posixpath.join(default_target(spark), f"yearly_totals_{tag}")
    checkpoint = posixpath.join(stable_checkpoint_root(spark), "streams", f"yearly_totals_{_source_tag(target)}")
    query = start_yearly_totals(read_folder_feed(spark, folder), target, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(target)


def conformed_schema(spark: SparkSession):
    """Schema of conformed lines (for reading a landing table back)."""
    empty = spark.createDataFrame([], FEED_SCHEMA)
    return conform_lines(empty).select(*CONFORMED_COLUMNS).schema


STREAM_YEARLY_TOTALS_SQL = f"""
SELECT anio, estado, CAST(SUM(total_nacimientos) AS BIGINT) AS total_nacimientos,
       CAST(COUNT(*) AS BIGINT) AS lineas
FROM ({FEED_CONFORM_SQL})
WHERE anio IS NOT NULL AND estado IS NOT NULL AND estado <> ''
GROUP BY anio, estado
"""
