"""Exporting a star as files for PostgreSQL's bulk load.

A server loads text files far faster than single inserts, and Spark writes
them in parallel without a connection.  The export folder holds one folder of
UTF-8 files per table, ``create.sql`` with the tables and their keys, and
``load.sql``, which loads the files in an order that the keys allow:

    cd <export folder> && psql -f create.sql -f load.sql

Foreign keys refuse fact rows whose keys match no dimension row.  Such rows
go to the Parquet table ``refused_facts`` instead, to be corrected.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.star import DIMENSION_KEYS
from starmart.plans.quality import orphan, with_key_matches
from starmart.plans.warehouse import FACT_KEYS, default_target
from starmart.session import cut_lineage, write_text_file
from starmart.sources.tables import TABLE_SCHEMAS, Star, read_star

SCHEMA = "nacimientos_dwh"
# Type names of PostgreSQL by Spark's.
TYPES = {"int": "integer", "bigint": "bigint", "string": "text", "boolean": "boolean"}
# Characters that PostgreSQL's text format writes as a backslash and a letter; the backslash comes first.
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def text_value(column: str, kind: str) -> Column:
    """A column in PostgreSQL's text format, null as ``\\N``."""
    value = F.col(column)
    if kind == "boolean":
        value = F.when(value, F.lit("t")).when(~value, F.lit("f"))
    elif kind == "string":
        value = reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), ESCAPES.items(), value)
    return F.coalesce(value.cast("string"), F.lit("\\N"))


def lines_of(df: DataFrame) -> DataFrame:
    """Every row as one line: all columns in order, separated by tabs."""
    return df.select(F.concat_ws("\t", *[text_value(c, kind) for c, kind in df.dtypes]).alias("linea"))


def split_refused(star: Star) -> tuple[DataFrame, DataFrame]:
    """Fact rows that the foreign keys accept, with a missing count as 0, and those that they refuse."""
    refused = reduce(lambda a, b: a | b, [F.col(k).isNull() | orphan(k) for k in FACT_KEYS])
    flagged = cut_lineage(with_key_matches(star).select(*star.fact.columns, refused.alias("is_refused")))
    accepted = flagged.where("not is_refused").drop("is_refused").fillna(0, ["total_nacimientos"])
    return accepted, flagged.where("is_refused").drop("is_refused")


def create_script(tables: dict[str, DataFrame], schema: str = SCHEMA) -> str:
    """Statements that create the schema, tables, keys and the fact's indexes.

    Text has no length limit and only keys must be present, since a loaded
    star may hold long or missing values that the export has to carry.
    """
    references = {key: name for name, key in DIMENSION_KEYS.items()}
    statements = [f"CREATE SCHEMA IF NOT EXISTS {schema};"]
    for name, df in tables.items():
        columns = []
        for i, (column, kind) in enumerate(df.dtypes):
            rule = " PRIMARY KEY" if i == 0 else ""
            if name not in DIMENSION_KEYS and column in references:
                rule = f" NOT NULL REFERENCES {schema}.{references[column]}"
            if column == "total_nacimientos":
                rule = " NOT NULL DEFAULT 0"
            columns.append(f"    {column} {TYPES[kind]}{rule}")
        statements.append(f"CREATE TABLE {schema}.{name} (\n" + ",\n".join(columns) + "\n);")
    statements += [f"CREATE INDEX ON {schema}.fact_nacimientos ({key});" for key in FACT_KEYS]
    return "\n".join(statements) + "\n"


def load_script(tables: dict[str, DataFrame], schema: str = SCHEMA) -> str:
    """psql commands that replace the tables' rows by the files' in one transaction."""
    names = ", ".join(f"{schema}.{name}" for name in tables)
    copies = [f"\\copy {schema}.{name} FROM PROGRAM 'cat {name}/part-*' WITH (ENCODING 'UTF8')" for name in tables]
    return "\n".join(["\\set ON_ERROR_STOP on", "BEGIN;", f"TRUNCATE {names};", *copies, "COMMIT;"]) + "\n"


def export_files(spark: SparkSession, star: Star, target: str) -> DataFrame:
    """Write the star's files and scripts to the folder ``target``; return the lines read back from them.

    ``table_name``, ``clave`` (the value of the table's first column) and ``linea``.
    """
    accepted, refused = split_refused(star)
    tables = {name: star.tables()[name] for name in DIMENSION_KEYS} | {"fact_nacimientos": accepted}
    written = []
    for name, df in tables.items():
        folder = posixpath.join(target, name)
        lines_of(df).write.mode("overwrite").text(folder)
        # Only the line feed ends a line: other line breaks may stand inside a text.
        lines = spark.read.text(folder, lineSep="\n").select(F.lit(name).alias("table_name"), F.col("value").alias("linea"))
        written.append(lines.select("table_name", F.substring_index("linea", "\t", 1).cast("bigint").alias("clave"), "linea"))
    refused.write.mode("overwrite").parquet(posixpath.join(target, "refused_facts"))
    write_text_file(spark, posixpath.join(target, "create.sql"), create_script(tables))
    write_text_file(spark, posixpath.join(target, "load.sql"), load_script(tables))
    return reduce(DataFrame.unionByName, written)


def warehouse_postgres_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star in ``folder`` for PostgreSQL into the session's warehouse."""
    return export_files(spark, read_star(spark, folder), default_target(spark, "nacimientos_postgres"))


def _lines_sql(name: str, declared: str, source: str) -> str:
    """The lines of one table; ``declared`` is its schema, and a null count is written as 0."""
    fields = []
    for column, kind in (part.split() for part in declared.split(", ")):
        value = f"CASE WHEN {column} THEN 't' WHEN NOT {column} THEN 'f' END" if kind == "boolean" else f"CAST({column} AS VARCHAR)"
        if kind == "string":
            value = f"replace(replace(replace(replace({column}, '\\', '\\\\'), chr(9), '\\t'), chr(10), '\\n'), chr(13), '\\r')"
        fields.append(f"COALESCE({value}, '{'0' if column == 'total_nacimientos' else chr(92) + 'N'}')")
    key = declared.split()[0]
    return f"SELECT '{name}' AS table_name, CAST({key} AS BIGINT) AS clave, {' || chr(9) || '.join(fields)} AS linea FROM {source}"


WAREHOUSE_POSTGRES_FILES_SQL = " UNION ALL ".join([
    *[_lines_sql(name, TABLE_SCHEMAS[name], name) for name in DIMENSION_KEYS],
    _lines_sql("fact_nacimientos", TABLE_SCHEMAS["fact_nacimientos"], "fact_nacimientos WHERE " + " AND ".join(
        f"{key} IN (SELECT {key} FROM {name})" for name, key in DIMENSION_KEYS.items()
    )),
])
