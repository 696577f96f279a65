"""Post-load checks and audits of a loaded star.

Checks return rows of ``(check_name, observed, severity, passed)``.  The
fact-side checks are computed in one pass: the fact is left-joined to the
key sets of its four dimensions (broadcast behind a size check) and every
count is one aggregate of a single global aggregation.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.operators.checks import Check, any_null, check_report, count_where
from starmart.operators.keys import consecutive_ids, small_side
from starmart.operators.star import DIMENSION_KEYS
from starmart.plans.warehouse import FACT_KEYS, default_target
from starmart.sources.tables import TABLE_SCHEMAS, Star, read_star

def null_keys_check() -> Check:
    return Check("null_keys", count_where(any_null(FACT_KEYS)))


def negative_counts_check() -> Check:
    return Check("negative_counts", count_where(F.col("total_nacimientos") < 0))


def coverage_check(expected: int = cat.EXPECTED_STATES) -> Check:
    return Check(
        "state_coverage", F.count_distinct("estado_key"), severity="warning",
        passes=lambda observed: observed >= expected,
    )


def with_key_matches(star: Star) -> DataFrame:
    """The fact with a ``_has_<key>`` flag per key: true when its dimension holds it."""
    out = star.fact
    for dim_name, key in DIMENSION_KEYS.items():
        keys = getattr(star, dim_name).select(key).distinct().withColumn(f"_has_{key}", F.lit(True))
        out = out.join(small_side(keys), key, "left")
    return out


def orphan(key: str) -> Column:
    """A non-null key its dimension does not hold."""
    return F.col(key).isNotNull() & F.col(f"_has_{key}").isNull()


def orphan_checks() -> list[Check]:
    return [Check(f"orphan_{key}", count_where(orphan(key))) for key in FACT_KEYS]


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: fact rows missing any of their four keys."""
    return check_report(read_star(spark, folder).fact, [null_keys_check()])


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Error check: fact rows with a negative births count."""
    return check_report(read_star(spark, folder).fact, [negative_counts_check()])


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Warning check: fewer distinct states in the fact than expected (32)."""
    return check_report(read_star(spark, folder).fact, [coverage_check()])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Error checks: fact keys that point at no dimension row, one row per key."""
    return check_report(with_key_matches(read_star(spark, folder)), orphan_checks())


def load_checks_of(star: Star, expected_states: int = cat.EXPECTED_STATES) -> DataFrame:
    """The full post-load report: seven checks in one aggregation pass."""
    checks = [null_keys_check(), negative_counts_check(), coverage_check(expected_states), *orphan_checks()]
    return check_report(with_key_matches(star), checks)


def load_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All post-load checks over the star in ``folder``."""
    return load_checks_of(read_star(spark, folder))


CHECK_NULL_KEYS_SQL = """
SELECT 'null_keys' AS check_name, CAST(COUNT(*) AS BIGINT) AS observed, 'error' AS severity, COUNT(*) = 0 AS passed
FROM fact_nacimientos
WHERE fecha_key IS NULL OR estado_key IS NULL OR madre_key IS NULL OR tipo_parto_key IS NULL
"""

CHECK_NON_NEGATIVE_SQL = """
SELECT 'negative_counts' AS check_name, CAST(COUNT(*) AS BIGINT) AS observed, 'error' AS severity, COUNT(*) = 0 AS passed
FROM fact_nacimientos WHERE total_nacimientos < 0
"""

CHECK_COVERAGE_SQL = """
SELECT 'state_coverage' AS check_name, CAST(COUNT(DISTINCT estado_key) AS BIGINT) AS observed,
       'warning' AS severity, COUNT(DISTINCT estado_key) >= 32 AS passed
FROM fact_nacimientos
"""

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT 'orphan_{k}' AS check_name, CAST(COUNT(*) AS BIGINT) AS observed, 'error' AS severity,
       COUNT(*) = 0 AS passed
FROM fact_nacimientos WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {d} WHERE {k} IS NOT NULL)"""
    for d, k in DIMENSION_KEYS.items()
)

LOAD_CHECKS_SQL = " UNION ALL ".join(
    [CHECK_NULL_KEYS_SQL, CHECK_NON_NEGATIVE_SQL, CHECK_COVERAGE_SQL, CHECK_FOREIGN_KEYS_SQL]
)


# ----------------------------------------------------------------- table rules

# Declared rules of the star's tables: columns that may be null, columns that
# must be unique besides each table's first column, and text length limits.
NULLABLE = {("dim_madre", "edad_madre")}
EXTRA_UNIQUE = {"dim_fecha": ["anio"], "dim_estado": ["clave_inegi"]}
MAX_LENGTHS = {
    "dim_fecha": {"decada": 10, "periodo": 20},
    "dim_estado": {"nombre_estado": 60, "abreviatura": 5, "region": 30, "zona": 20},
    "dim_madre": {"grupo_edad": 20, "escolaridad": 40, "estado_civil": 30},
    "dim_tipo_parto": {"tipo_parto": 20, "institucion": 40, "lugar_parto": 30},
}
TABLE_ORDER = ["fact_nacimientos", "dim_fecha", "dim_estado", "dim_madre", "dim_tipo_parto"]

RULE_COLUMNS = "table_name string, rule string, column_name string, violations bigint, severity string, passed boolean"


def _rule_rows(table: str, df: DataFrame) -> DataFrame:
    """Not-null and length violations of one table in one aggregation, plus uniqueness."""
    rules: list[tuple[str, str, Column]] = []
    for c in df.columns:
        if (table, c) not in NULLABLE:
            rules.append(("not_null", c, count_where(F.col(c).isNull())))
    for c, limit in MAX_LENGTHS.get(table, {}).items():
        rules.append(("max_length", c, count_where(F.char_length(c) > limit)))
    agg = df.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(f"_r{i}") for i, (_, _, e) in enumerate(rules)])
    rows = agg.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.lit(col).alias("column_name"), F.col(f"_r{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(rules)
    ])))
    for c in [df.columns[0], *EXTRA_UNIQUE.get(table, [])]:
        dupes = (
            df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
        )
        rows = rows.unionByName(dupes.select(
            F.lit(table).alias("table_name"), F.lit("unique").alias("rule"), F.lit(c).alias("column_name"),
            "violations",
        ))
    return rows


def check_constraints_of(star: Star) -> DataFrame:
    """Declared table rules audited: uniqueness, required values, length limits."""
    tables = star.tables()
    out = None
    for t in TABLE_ORDER:
        rows = _rule_rows(t, tables[t])
        out = rows if out is None else out.unionByName(rows)
    return out.select(
        "table_name", "rule", "column_name", "violations", F.lit("error").alias("severity"),
        (F.col("violations") == 0).alias("passed"),
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the star in ``folder`` against its declared table rules."""
    return check_constraints_of(read_star(spark, folder))


def _constraints_sql() -> str:
    parts = []
    for t in TABLE_ORDER:
        cols = [c.split()[0] for c in TABLE_SCHEMAS[t].split(", ")]
        for c in cols:
            if (t, c) not in NULLABLE:
                parts.append(f"SELECT '{t}', 'not_null', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {t}")
        for c in [cols[0], *EXTRA_UNIQUE.get(t, [])]:
            parts.append(
                f"SELECT '{t}', 'unique', '{c}', COALESCE(SUM(n), 0) FROM "
                f"(SELECT COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
            )
        for c, limit in MAX_LENGTHS.get(t, {}).items():
            parts.append(f"SELECT '{t}', 'max_length', '{c}', COUNT(*) FILTER (WHERE length({c}) > {limit}) FROM {t}")
    body = " UNION ALL ".join(parts)
    return (
        "SELECT tn AS table_name, r AS rule, cn AS column_name, CAST(v AS BIGINT) AS violations, "
        f"'error' AS severity, v = 0 AS passed FROM ({body}) AS x(tn, r, cn, v)"
    )


CHECK_CONSTRAINTS_SQL = _constraints_sql()


# ----------------------------------------------------------------- orphans

def fact_orphans_of(star: Star) -> DataFrame:
    """Fact rows with a null or unmatched key, naming every failing key in key order."""
    flagged = with_key_matches(star)
    failing = [F.when(F.col(k).isNull() | orphan(k), F.lit(k)) for k in FACT_KEYS]
    motivo = F.concat_ws(",", *failing)
    return flagged.select("nacimiento_id", motivo.alias("motivo"), "total_nacimientos").where(
        F.col("motivo") != ""
    )


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the star's orphaned fact rows to their own table; return it read back."""
    target = posixpath.join(default_target(spark), "fact_orphans")
    fact_orphans_of(read_star(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


FACT_ORPHANS_SQL = """
WITH m AS (
  SELECT f.nacimiento_id, f.total_nacimientos,
         concat_ws(',',
           CASE WHEN f.fecha_key IS NULL OR d.fecha_key IS NULL THEN 'fecha_key' END,
           CASE WHEN f.estado_key IS NULL OR e.estado_key IS NULL THEN 'estado_key' END,
           CASE WHEN f.madre_key IS NULL OR m.madre_key IS NULL THEN 'madre_key' END,
           CASE WHEN f.tipo_parto_key IS NULL OR t.tipo_parto_key IS NULL THEN 'tipo_parto_key' END) AS motivo
  FROM fact_nacimientos f
  LEFT JOIN (SELECT DISTINCT fecha_key FROM dim_fecha) d ON d.fecha_key = f.fecha_key
  LEFT JOIN (SELECT DISTINCT estado_key FROM dim_estado) e ON e.estado_key = f.estado_key
  LEFT JOIN (SELECT DISTINCT madre_key FROM dim_madre) m ON m.madre_key = f.madre_key
  LEFT JOIN (SELECT DISTINCT tipo_parto_key FROM dim_tipo_parto) t ON t.tipo_parto_key = f.tipo_parto_key
)
SELECT nacimiento_id, motivo, total_nacimientos FROM m WHERE motivo <> ''
"""


# ----------------------------------------------------------------- natural keys

NATURAL_KEYS = {
    "dim_fecha": ("fecha_key", ["anio"]),
    "dim_estado": ("estado_key", ["nombre_estado"]),
    "dim_madre": ("madre_key", ["grupo_edad", "escolaridad", "estado_civil"]),
    "dim_tipo_parto": ("tipo_parto_key", ["tipo_parto", "institucion", "lugar_parto"]),
}


def dimension_natural_keys_of(star: Star) -> DataFrame:
    """Natural keys held by two or more rows of a dimension, with their surrogate keys."""
    out = None
    tables = star.tables()
    for t, (key, parts) in NATURAL_KEYS.items():
        dim = tables[t]
        complete = dim.where(~any_null(parts))
        dupes = complete.groupBy(*parts).agg(
            F.sort_array(F.collect_list(F.col(key).cast("int"))).alias("claves"),
            F.count(F.lit(1)).alias("filas"),
        ).where(F.col("filas") > 1)
        rows = dupes.select(
            F.lit(t).alias("table_name"),
            F.concat_ws(" | ", *[F.col(p).cast("string") for p in parts]).alias("clave_natural"),
            "claves", "filas",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def dimension_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ambiguous natural keys in the loaded dimensions of ``folder``."""
    return dimension_natural_keys_of(read_star(spark, folder))


DIMENSION_NATURAL_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, concat_ws(' | ', {', '.join(f'CAST({p} AS VARCHAR)' for p in parts)}) AS clave_natural,
       list_sort(list(CAST({key} AS INTEGER))) AS claves, CAST(COUNT(*) AS BIGINT) AS filas
FROM {t} WHERE {' AND '.join(f'{p} IS NOT NULL' for p in parts)}
GROUP BY {', '.join(parts)} HAVING COUNT(*) > 1"""
    for t, (key, parts) in NATURAL_KEYS.items()
)


# ----------------------------------------------------------------- renumbering

def fact_surrogate_ids_of(fact: DataFrame) -> DataFrame:
    """New consecutive ids 1..n in key order (nulls first), old id as tie-break."""
    numbered = consecutive_ids(fact.select("nacimiento_id", *FACT_KEYS), [*FACT_KEYS, "nacimiento_id"], "nuevo_id")
    return numbered.select("nacimiento_id", "nuevo_id")


def fact_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free renumbering of the loaded fact in ``folder``."""
    return fact_surrogate_ids_of(read_star(spark, folder).fact)


FACT_SURROGATE_IDS_SQL = """
SELECT nacimiento_id, CAST(row_number() OVER (
  ORDER BY fecha_key NULLS FIRST, estado_key NULLS FIRST, madre_key NULLS FIRST,
           tipo_parto_key NULLS FIRST, nacimiento_id) AS BIGINT) AS nuevo_id
FROM fact_nacimientos
"""
