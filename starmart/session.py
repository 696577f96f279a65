"""Session-level locations: where lineage cuts and warehouse tables go.

The cluster names a shared folder for checkpoints in ``spark.checkpoint.dir``
and one for tables in ``spark.sql.warehouse.dir``.  Both are read from the
running session; a checkpoint folder is only set here when the session has
none, and then inside the warehouse folder, which the cluster shares too.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """The session's table folder (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder, setting one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or posixpath.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def stable_checkpoint_root(spark: SparkSession) -> str:
    """A checkpoint folder that stays the same across applications.

    ``SparkContext.getCheckpointDir`` adds a per-application subfolder, which
    suits lineage cuts but not streaming checkpoints: a restarted stream must
    find its offsets and state again.  This is the configured
    ``spark.checkpoint.dir`` itself, or the warehouse's ``_checkpoints``.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or posixpath.join(warehouse_root(spark), "_checkpoints")).rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet staging table in the checkpoint folder.

    Used where a result must not be recomputed (differently, or at all)
    after a lost executor, for example before numbering rows by partition,
    and where several jobs read one expensive intermediate.  Writing a
    table computes ``df`` once; ``DataFrame.checkpoint`` would compute it
    twice (one job to count, one to write) unless it were also cached.  The
    staged table is columnar, so later reads prune columns.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def in_one_file(df: DataFrame) -> DataFrame:
    """``df`` in one partition, to be written as one file.

    Only finished rows are gathered.  ``coalesce(1)`` would compute all
    partitions of the last stage in the writing task, which then needs the
    memory of each one's aggregation and joins.
    """
    return df.repartition(1)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's state."""
    return posixpath.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def warehouse_table_path(spark: SparkSession, table: str, database: str = "nacimientos_dwh") -> str:
    """Folder of ``table`` in ``database`` under the session's table folder."""
    return posixpath.join(warehouse_root(spark), f"{database}.db", table)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as the UTF-8 file ``path`` on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
