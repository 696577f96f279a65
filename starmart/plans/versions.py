"""Publishing the warehouse as complete versions.

Each version has a folder of its own with all five star tables, which is
written whole and never changed.  A log folder beside them holds one small file
per publication; the latest names the folder that readers get.  It
appears by a rename, so readers switch all tables at once, and going back
to an earlier version only adds a line to the log.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse import (
    WAREHOUSE_REGISTER_TABLES_SQL, LoadCheckFailed, default_target, read_written_star, run_load, write_star,
)
from starmart.session import write_text_file
from starmart.sources.tables import Star, read_star, read_table

LOG = "publications"
LOG_SCHEMA = "entry bigint, version int, folder string"


class VersionedWarehouse:
    """The versions published under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def publications(self) -> list[Row]:
        """Every publication so far in order, one row per load or return."""
        log = posixpath.join(self.root, LOG)
        if not self._files.exists(self._path(log)):
            return []
        return self.spark.read.schema(LOG_SCHEMA).json(log).orderBy("entry").collect()

    def current_version(self) -> int:
        """The number of the version that readers get now."""
        return self.publications()[-1]["version"]

    def read(self, version: int | None = None) -> Star:
        """The tables of ``version``, by default of the current one."""
        return read_written_star(self.spark, posixpath.join(self.root, self._folder_of(version or self.current_version())))

    def publish(self, star: Star) -> int:
        """Write ``star`` as the next version, let readers switch to it and return its number."""
        version, folder = self._next()
        write_star(star, posixpath.join(self.root, folder))
        self._announce(version, folder)
        return version

    def load(self, raw: DataFrame, catalog: DataFrame) -> int:
        """Load a raw feed as the next version and return its number.

        If an error check fails, readers keep the version they have, the check
        report is stored under ``failed_loads`` and ``LoadCheckFailed`` is raised.
        """
        version, folder = self._next()
        try:
            run_load(self.spark, raw, catalog, posixpath.join(self.root, folder))
        except LoadCheckFailed as failed:
            failed.report.write.parquet(posixpath.join(self.root, "failed_loads", folder))
            raise
        self._announce(version, folder)
        return version

    def return_to(self, version: int) -> None:
        """Let readers have an earlier version again; nothing is loaded or copied."""
        self._announce(version, self._folder_of(version))

    def _folder_of(self, version: int) -> str:
        folders = {p["version"]: p["folder"] for p in self.publications()}
        if version not in folders:
            raise ValueError(f"{self.root} has no version {version}, only {sorted(folders)}")
        return folders[version]

    def _next(self) -> tuple[int, str]:
        # A load that stopped halfway leaves a folder that no publication names; the next one gets another.
        version = max((p["version"] for p in self.publications()), default=0) + 1
        return version, f"version-{version}-{uuid.uuid4().hex}"

    def _announce(self, version: int, folder: str) -> None:
        entry = len(self.publications()) + 1
        # Readers skip files whose names start with an underscore.
        draft = posixpath.join(self.root, LOG, f"_{uuid.uuid4().hex}")
        final = self._path(posixpath.join(self.root, LOG, f"{entry:012d}.json"))
        write_text_file(self.spark, draft, json.dumps({"entry": entry, "version": version, "folder": folder}) + "\n")
        if self._files.exists(final) or not self._files.rename(self._path(draft), final):
            raise RuntimeError(f"another job published to {self.root} at the same time; version {version} isn't published")


def table_sizes(star: Star) -> DataFrame:
    """``table_name``, ``filas`` and ``nacimientos`` (the fact's births, null for dimensions) of a star's tables."""
    sizes = []
    for name, df in star.tables().items():
        births = F.coalesce(F.sum("total_nacimientos"), F.lit(0)) if name == "fact_nacimientos" else F.lit(None)
        sizes.append(df.agg(F.lit(name).alias("table_name"), F.count("*").alias("filas"), births.cast("bigint").alias("nacimientos")))
    return reduce(DataFrame.unionByName, sizes)


def publish_in_turn(warehouse: VersionedWarehouse, star: Star, feeds: list[DataFrame], catalog: DataFrame) -> DataFrame:
    """Publish ``star``, load each feed and return to the first version; report what readers find after each step."""
    read_after = {1: [1]} if warehouse.publish(star) == 1 else {}
    if not read_after:
        raise ValueError(f"{warehouse.root} has versions already")
    for step, raw in enumerate(feeds, 2):
        with suppress(LoadCheckFailed):
            warehouse.load(raw, catalog)
        read_after.setdefault(warehouse.current_version(), []).append(step)
    warehouse.return_to(1)
    read_after[warehouse.current_version()].append(len(feeds) + 2)
    found = [
        table_sizes(warehouse.read(version)).select(
            F.explode(F.array(*map(F.lit, steps))).alias("paso"), "table_name", F.lit(version).alias("version"), "filas", "nacimientos"
        )
        for version, steps in read_after.items()
    ]
    return reduce(DataFrame.unionByName, found)


def warehouse_publish_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``folder``'s star, then loads of its two feeds, in a new folder of the session's warehouse."""
    root = posixpath.join(default_target(spark, "nacimientos_versiones"), uuid.uuid4().hex)
    feeds = [read_table(spark, folder, name) for name in ("birth_feed", "birth_feed_revised")]
    return publish_in_turn(VersionedWarehouse(spark, root), read_star(spark, folder), feeds, read_table(spark, folder, "state_catalog"))


# Each load as its tables' sizes, without rows if a check fails.
_GIVEN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS filas, {births} AS nacimientos FROM {name}"
    for name, births in [("dim_fecha", "NULL"), ("dim_estado", "NULL"), ("dim_madre", "NULL"), ("dim_tipo_parto", "NULL"),
                         ("fact_nacimientos", "COALESCE(SUM(total_nacimientos), 0)")]
)
WAREHOUSE_PUBLISH_VERSIONS_SQL = f"""
WITH given AS ({_GIVEN_SQL}),
one AS (SELECT table_name, filas, nacimientos FROM ({WAREHOUSE_REGISTER_TABLES_SQL.replace('birth_feed_revised', 'birth_feed')})),
two AS (SELECT table_name, filas, nacimientos FROM ({WAREHOUSE_REGISTER_TABLES_SQL})),
n AS (SELECT (SELECT COUNT(*) FROM one) // 5 AS one, (SELECT COUNT(*) FROM two) // 5 AS two),
steps AS (
  SELECT 1 AS paso, 1 AS version, * FROM given UNION ALL SELECT 4, 1, * FROM given
  UNION ALL SELECT 2, 2, * FROM one UNION ALL SELECT 2, 1, * FROM given WHERE (SELECT one FROM n) = 0
  UNION ALL SELECT 3, 2 + (SELECT one FROM n), * FROM two
  UNION ALL SELECT 3, 2, * FROM one WHERE (SELECT two FROM n) = 0
  UNION ALL SELECT 3, 1, * FROM given WHERE (SELECT one + two FROM n) = 0
)
SELECT paso, table_name, CAST(version AS INTEGER) AS version, filas, CAST(nacimientos AS BIGINT) AS nacimientos FROM steps
"""
