"""Bringing a running PostgreSQL warehouse up to a new load by its differences.

Emptying and reloading a fact leaves dashboards without data meanwhile.  Here
the loaded fact is compared with a new load cell by cell, and only the
differences are exported: rows to delete, update and insert, and the dimension
rows that they need.  ``merge.sql`` applies them as one transaction:

    cd <export folder> && psql -f merge.sql
"""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import consecutive_ids
from starmart.operators.star import DIMENSION_KEYS, star_join
from starmart.plans.conform import FEED_CONFORM_SQL, capitalized_label, conform_feed, spread
from starmart.plans.postgres_files import SCHEMA, lines_of
from starmart.plans.warehouse import (
    FACT_KEYS, MOTHER_NATURAL_KEY, LoadCheckFailed, build_star, check_fact, default_target, resolve_keys,
)
from starmart.session import cut_lineage, write_text_file
from starmart.sources.tables import Star, read_star, read_table

CELL = ["anio", "nombre_estado", "grupo_edad", "escolaridad", "estado_civil", "tipo_parto"]
CHANGES_SCHEMA = (
    "operacion string, nacimiento_id bigint, anio int, nombre_estado string, grupo_edad string, escolaridad string, "
    "estado_civil string, tipo_parto string, total_nacimientos bigint"
)
# By which columns a new load's dimension rows are found among the loaded ones.
MEMBERS = {"dim_fecha": ["anio"], "dim_estado": ["nombre_estado"], "dim_madre": MOTHER_NATURAL_KEY, "dim_tipo_parto": ["tipo_parto"]}


def respelled(star: Star) -> Star:
    """The star with delivery types spelt as the load spells them."""
    return replace(star, dim_tipo_parto=star.dim_tipo_parto.withColumn("tipo_parto", capitalized_label("tipo_parto")))


def cells_of(star: Star) -> DataFrame:
    """Every fact row with the values that its keys stand for; rows with a null or unmatched key are left out."""
    return star_join(respelled(star), list(DIMENSION_KEYS)).select("nacimiento_id", *CELL, "total_nacimientos")


def changes_between(loaded: Star, target: Star) -> DataFrame:
    """What to delete ('borrar'), update ('actualizar') and insert ('insertar') so that ``loaded`` has ``target``'s cells.

    Of loaded rows with the same cell the one with the smallest id stays.
    """
    wanted = cut_lineage(cells_of(target).select(*CELL, "total_nacimientos"))
    row = F.struct("nacimiento_id", F.col("total_nacimientos").alias("loaded"))
    first = cells_of(loaded).groupBy(*CELL).agg(F.min(row).alias("row")).select(*CELL, "row.*")
    staying = cut_lineage(first.join(wanted, CELL))
    deleted = loaded.fact.select("nacimiento_id").join(staying, "nacimiento_id", "left_anti").withColumn("operacion", F.lit("borrar"))
    updated = staying.where(~F.col("loaded").eqNullSafe(F.col("total_nacimientos"))).drop("loaded").withColumn("operacion", F.lit("actualizar"))
    inserted = wanted.join(staying, CELL, "left_anti").withColumn("operacion", F.lit("insertar"))
    changes = updated.unionByName(deleted, allowMissingColumns=True).unionByName(inserted, allowMissingColumns=True)
    return changes.select("operacion", "nacimiento_id", *CELL, "total_nacimientos")


def new_members(loaded: Star, target: Star) -> dict[str, DataFrame]:
    """Dimension rows of ``target`` that ``loaded`` lacks, numbered after its own; a year is its own key."""
    have, want, found = respelled(loaded).tables(), respelled(target).tables(), {}
    for name, natural in MEMBERS.items():
        key = DIMENSION_KEYS[name]
        rows = want[name].join(have[name].select(*natural), natural, "left_anti").select(*want[name].columns)
        if name != "dim_fecha":
            last = have[name].agg(F.coalesce(F.max(key), F.lit(0))).scalar()
            rows = consecutive_ids(rows, [key], "position").withColumn(key, (last + F.col("position")).cast("int")).drop("position")
        found[name] = cut_lineage(rows)
    return found


def with_keys(changes: DataFrame, loaded: Star, members: dict[str, DataFrame]) -> DataFrame:
    """The changes as the server applies them: operation, id, the four keys of new rows and the births."""
    dims = {name: df.unionByName(members[name]) for name, df in respelled(loaded).tables().items() if name in members}
    cells = changes.withColumnRenamed("nombre_estado", "estado")
    keyed = resolve_keys(cells, dims["dim_estado"], dims["dim_madre"], dims["dim_tipo_parto"])
    return keyed.select("operacion", "nacimiento_id", *FACT_KEYS, "total_nacimientos")


def merge_statements(schema: str = SCHEMA) -> list[str]:
    """SQL that applies the table ``cambios`` to the fact; the database numbers new rows."""
    fact, keys = f"{schema}.fact_nacimientos", ", ".join(FACT_KEYS)
    return [
        f"DELETE FROM {fact} AS f USING cambios AS c WHERE c.operacion = 'borrar' AND f.nacimiento_id = c.nacimiento_id;",
        f"UPDATE {fact} AS f SET total_nacimientos = c.total_nacimientos FROM cambios AS c "
        "WHERE c.operacion = 'actualizar' AND f.nacimiento_id = c.nacimiento_id;",
        f"INSERT INTO {fact} (nacimiento_id, {keys}, total_nacimientos) "
        f"SELECT (SELECT COALESCE(MAX(nacimiento_id), 0) FROM {fact}) + row_number() OVER (ORDER BY {keys}), {keys}, total_nacimientos "
        "FROM cambios WHERE operacion = 'insertar';",
    ]


def merge_script(schema: str = SCHEMA) -> str:
    """psql commands that add the new dimension rows and apply the changes in one transaction, while readers go on."""
    copy = lambda table, folder: f"\\copy {table} FROM PROGRAM 'cat {folder}/part-*' WITH (ENCODING 'UTF8')"
    columns = ", ".join(["operacion text", "nacimiento_id bigint", *[f"{key} integer" for key in FACT_KEYS], "total_nacimientos bigint"])
    return "\n".join([
        "\\set ON_ERROR_STOP on", "BEGIN;", f"LOCK TABLE {schema}.fact_nacimientos IN SHARE ROW EXCLUSIVE MODE;",
        *[copy(f"{schema}.{name}", name) for name in MEMBERS],
        f"CREATE TEMPORARY TABLE cambios ({columns}) ON COMMIT DROP;", copy("cambios", "cambios"), *merge_statements(schema), "COMMIT;",
    ]) + "\n"


def export_changes(spark: SparkSession, loaded: Star, target: Star, folder: str) -> DataFrame:
    """Write the files and the script that turn ``loaded`` into ``target`` to ``folder``; return the changes.

    Raises ``LoadCheckFailed`` before anything is written if ``target`` fails an error check.
    """
    target = replace(target, fact=cut_lineage(target.fact))
    check_fact(target.fact)
    changes = cut_lineage(changes_between(loaded, target))
    members = new_members(loaded, target)
    for name, rows in members.items():
        lines_of(rows).write.mode("overwrite").text(posixpath.join(folder, name))
    lines_of(with_keys(changes, loaded, members)).write.mode("overwrite").text(posixpath.join(folder, "cambios"))
    write_text_file(spark, posixpath.join(folder, "merge.sql"), merge_script())
    return changes


def warehouse_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that bring ``folder``'s star to a load of its revised feed; none if that load fails its checks."""
    feed = conform_feed(spread(read_table(spark, folder, "birth_feed_revised")))
    target = build_star(feed, read_table(spark, folder, "state_catalog")).star
    try:
        return export_changes(spark, read_star(spark, folder), target, default_target(spark, "nacimientos_cambios"))
    except LoadCheckFailed:
        return spark.createDataFrame([], CHANGES_SCHEMA)


_CELL = ", ".join(CELL)
WAREHOUSE_MERGE_CHANGES_SQL = f"""
WITH t AS (SELECT anio, estado AS nombre_estado, grupo_edad, escolaridad, estado_civil, tipo_parto, SUM(total_nacimientos) AS total
           FROM ({FEED_CONFORM_SQL.replace('birth_feed', 'birth_feed_revised')})
           WHERE anio IS NOT NULL AND estado IS NOT NULL AND estado <> '' GROUP BY ALL),
d AS (SELECT tipo_parto_key, upper(substr(trim(tipo_parto), 1, 1)) || lower(substr(trim(tipo_parto), 2)) AS tipo_parto FROM dim_tipo_parto),
l AS (SELECT nacimiento_id, {_CELL}, total_nacimientos AS loaded FROM fact_nacimientos
      JOIN dim_fecha USING (fecha_key) JOIN dim_estado USING (estado_key) JOIN dim_madre USING (madre_key) JOIN d USING (tipo_parto_key)
      QUALIFY row_number() OVER (PARTITION BY {_CELL} ORDER BY nacimiento_id) = 1),
s AS (SELECT * FROM l JOIN t USING ({_CELL})),
changes AS (
  SELECT 'borrar' AS operacion, nacimiento_id, NULL AS anio, NULL AS nombre_estado, NULL AS grupo_edad, NULL AS escolaridad,
         NULL AS estado_civil, NULL AS tipo_parto, NULL AS total_nacimientos
  FROM fact_nacimientos WHERE nacimiento_id NOT IN (SELECT nacimiento_id FROM s)
  UNION ALL SELECT 'actualizar', nacimiento_id, {_CELL}, total FROM s WHERE loaded IS DISTINCT FROM total
  UNION ALL SELECT 'insertar', NULL, {_CELL}, total FROM t ANTI JOIN s USING ({_CELL})
)
SELECT * REPLACE (CAST(anio AS INTEGER) AS anio, CAST(total_nacimientos AS BIGINT) AS total_nacimientos) FROM changes
WHERE NOT EXISTS (SELECT 1 FROM t WHERE total < 0)
"""
