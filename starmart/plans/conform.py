"""Conforming the raw births feed.

One set of rules turns a raw text line into the typed values the warehouse
load uses.  They are plain column expressions, so the same rules serve the
batch load, the streaming landing job, the CSV reader and the audits that
show how each raw spelling is cleaned.

Scale notes: conforming is a narrow (per-row) projection; the only shuffle
is the de-duplication of re-ingested lines on (lote_id, fila), which runs
after conforming so that it moves compact typed values instead of raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.functions.numbers import PARSE_DECIMAL
from starmart.functions.numbers import parse_truncated
from starmart.functions.text import capitalize_first, strip_ws, zone_from_region
from starmart.session import replace_table, warehouse_table_path
from starmart.sources.tables import read_feed, read_table

CONFORMED_COLUMNS = [
    "lote_id", "fila", "anio", "estado", "grupo_edad", "is_adolescente", "escolaridad",
    "nivel_escolar", "estado_civil", "tipo_parto", "institucion", "lugar_parto",
    "total_nacimientos",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- column rules

def year_value(raw: Column | str) -> Column:
    """Year as int: stripped text read as a decimal and truncated; NULL if not a number."""
    return parse_truncated(raw, "int")


def count_value(raw: Column | str) -> Column:
    """Births as long: stripped text read as a decimal and truncated; 0 if not a number."""
    return F.coalesce(parse_truncated(raw, "bigint"), F.lit(0).cast("bigint"))


def teen_flag(raw: Column | str) -> Column:
    """True only for the lower-cased, unstripped text 'true', '1' or 'yes'."""
    return F.coalesce(F.lower(_col(raw)).isin(cat.TRUE_FLAG_SPELLINGS), F.lit(False))


def _education_from_key(key: Column, stripped: Column) -> tuple[Column, Column]:
    is_default = key.isNull() | (key == cat.EDUCATION_UNSPECIFIED)
    label = F.when(is_default, F.lit(cat.EDUCATION_LEVELS[2]))
    level = F.when(is_default, F.lit(cat.EDUCATION_DEFAULT_LEVEL))
    for lvl, name in enumerate(cat.EDUCATION_LEVELS):
        label = label.when(key == name.lower(), F.lit(name))
        level = level.when(key == name.lower(), F.lit(lvl))
    return label.otherwise(stripped), level.otherwise(F.lit(cat.EDUCATION_DEFAULT_LEVEL))


def education_label_and_level(raw: Column | str) -> tuple[Column, Column]:
    """(label, level 0-4) for a raw education text.

    The five standard labels are matched case- and padding-insensitively;
    'no especificado' and NULL are imputed to 'Secundaria' at level 2; any
    other text keeps its stripped spelling at level 2.
    """
    stripped = strip_ws(raw)
    return _education_from_key(F.lower(stripped), stripped)


def education_level_of_label(label: Column | str) -> Column:
    """The level a conformed education label carries (2 for non-standard labels)."""
    lv = F.when(F.lit(False), F.lit(0))
    for lvl, name in enumerate(cat.EDUCATION_LEVELS):
        lv = lv.when(_col(label) == name, F.lit(lvl))
    return lv.otherwise(F.lit(cat.EDUCATION_DEFAULT_LEVEL))


def padded_label(raw: Column | str, default: str) -> Column:
    """Stripped text; NULL becomes ``default``."""
    return F.coalesce(strip_ws(raw), F.lit(default))


def capitalized_label(raw: Column | str, default: str = cat.UNSPECIFIED) -> Column:
    """Stripped, first character upper-case and the rest lower; NULL gives ``default``."""
    return F.coalesce(capitalize_first(strip_ws(raw)), F.lit(default))


def age_band(age: Column | str) -> tuple[Column, Column]:
    """(band, teen flag) from a numeric age.

    NULL or NaN gives 'No especificado' and false.  Otherwise the age is
    truncated: 0-14 '< 15', 15-19 '15-19' (both teen), 20-24, 25-29, 30-34,
    and 35-99 or anything outside 0-99 gives '35+'.
    """
    a = _col(age).cast("double")
    missing = a.isNull() | F.isnan(a)
    # Compared on the double so that huge or infinite ages need no cast:
    # the truncated age is below 0 exactly when a <= -1, above 99 when a >= 100.
    band = (
        F.when(missing, F.lit(cat.UNSPECIFIED))
        .when((a <= -1) | (a >= 100), F.lit("35+"))
        .when(a < 15, F.lit("< 15"))
        .when(a < 20, F.lit("15-19"))
        .when(a < 25, F.lit("20-24"))
        .when(a < 30, F.lit("25-29"))
        .when(a < 35, F.lit("30-34"))
        .otherwise(F.lit("35+"))
    )
    teen = F.coalesce(band.isin(cat.TEEN_BANDS), F.lit(False))
    return band, teen


def period_label(year: Column | str, labels: tuple[str, str]) -> Column:
    """First label for years up to the cut year (2014), the second after."""
    return F.when(_col(year) <= cat.PERIOD_CUT_YEAR, F.lit(labels[0])).otherwise(F.lit(labels[1]))


def decade_label(year: Column | str) -> Column:
    """Decade start followed by 's', e.g. '2010s' for 2016."""
    return F.concat((F.floor(_col(year) / 10) * 10).cast("int").cast("string"), F.lit("s"))


# ---------------------------------------------------------------- feed jobs

def spread(raw: DataFrame) -> DataFrame:
    """Round-robin a coarse input over the session's cores before heavy per-row work.

    A large feed arrives as many files and already has more input splits
    than cores, so this is then a no-op; a feed stored as one or two big
    files would otherwise be conformed by one or two tasks.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    return raw.repartition(cores) if raw.rdd.getNumPartitions() < cores else raw


def conform_lines(raw: DataFrame) -> DataFrame:
    """Typed, conformed values of each raw line (copies not yet removed).

    Stripping runs once per column in a first projection; the labels are
    derived from the stripped values in a second one, which the optimizer
    keeps separate rather than repeat the string work in every branch.
    """
    stripped = raw.select(
        F.col("lote_id").cast("bigint").alias("lote_id"),
        F.col("fila").cast("int").alias("fila"),
        strip_ws("anio").alias("_anio"),
        strip_ws("estado").alias("estado"),
        strip_ws("grupo_edad").alias("_grupo"),
        F.lower("is_adolescente").alias("_flag"),
        strip_ws("escolaridad").alias("_edu"),
        strip_ws("estado_civil").alias("_civil"),
        strip_ws("tipo_parto").alias("_parto"),
        strip_ws("institucion").alias("_inst"),
        strip_ws("lugar_parto").alias("_lugar"),
        strip_ws("total_nacimientos").alias("_total"),
    ).withColumn("_edu_key", F.lower("_edu"))
    label, level = _education_from_key(F.col("_edu_key"), F.col("_edu"))
    return stripped.select(
        "lote_id",
        "fila",
        F.col("_anio").try_cast(PARSE_DECIMAL).try_cast("int").alias("anio"),
        "estado",
        F.coalesce("_grupo", F.lit(cat.UNSPECIFIED)).alias("grupo_edad"),
        F.coalesce(F.col("_flag").isin(cat.TRUE_FLAG_SPELLINGS), F.lit(False)).alias("is_adolescente"),
        label.alias("escolaridad"),
        level.alias("nivel_escolar"),
        F.coalesce(capitalize_first("_civil"), F.lit(cat.UNSPECIFIED)).alias("estado_civil"),
        F.coalesce(capitalize_first("_parto"), F.lit(cat.UNSPECIFIED)).alias("tipo_parto"),
        F.coalesce("_inst", F.lit(cat.UNSPECIFIED)).alias("institucion"),
        F.coalesce("_lugar", F.lit(cat.DEFAULT_PLACE)).alias("lugar_parto"),
        F.coalesce(F.col("_total").try_cast(PARSE_DECIMAL).try_cast("bigint"), F.lit(0).cast("bigint"))
        .alias("total_nacimientos"),
    )


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (lote_id, fila).

    Copies of a line are identical whole lines (a (lote_id, fila) pair
    always carries the same line), so a plain ``distinct`` over the
    conformed values removes exactly the copies.  It plans as a hash
    aggregate on the grouping keys alone, with map-side de-duplication
    before the one shuffle; ``dropDuplicates(keys)`` would instead carry
    ``first()`` buffers of strings and fall back to a sort-based aggregate.
    """
    return df.distinct()


# Up to this many files with repeated lines, their ids are pushed into the
# feed scan as a literal filter; beyond it they are joined as a table.
REPEATED_FILES_LIST_MAX = 10_000


def files_with_repeats(raw: DataFrame) -> DataFrame:
    """lote_ids of files that hold some (lote_id, fila) line more than once.

    A pass over two columns: each 64 neighbouring line numbers of a file are
    marked in one long, so a task keeps and shuffles one row per 64 lines.  A
    file repeats lines exactly where it has more lines than marks.
    """
    mark = F.expr("shiftleft(1L, cast(fila & 63 as int))")
    per_block = raw.groupBy("lote_id", F.shiftright("fila", 6).alias("_block")).agg(
        F.count(F.lit(1)).alias("_n"), F.bit_or(mark).alias("_marks")
    )
    repeats = per_block.where(F.col("_n") > F.coalesce(F.bit_count("_marks"), F.lit(1)))
    return repeats.select(F.col("lote_id").cast("bigint").alias("lote_id")).distinct()


def conform_feed(raw: DataFrame) -> DataFrame:
    """Conformed feed: one typed row per distinct delivered line."""
    return without_copies(raw, conform_lines(raw))


def without_copies(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines``, a projection of ``raw`` with its lote_id and fila, with each delivered line once.

    Copies only occur in files ingested more than once, so only those
    files' lines go through the de-duplication shuffle; lines of every
    other file pass straight through.  The repeated files are found first
    (``files_with_repeats``); while they are few, their ids filter the two
    halves of the scan directly, so the de-duplicated half reads only
    their row groups.
    """
    repeated = files_with_repeats(raw)
    ids = [r["lote_id"] for r in repeated.limit(REPEATED_FILES_LIST_MAX + 1).collect()]
    if not ids:
        return lines
    if len(ids) <= REPEATED_FILES_LIST_MAX:
        in_repeated = F.col("lote_id").isNull() | F.col("lote_id").isin([i for i in ids if i is not None])
        return lines.where(~in_repeated).unionByName(distinct_lines(lines.where(in_repeated)))
    return lines.join(repeated, "lote_id", "left_anti").unionByName(
        distinct_lines(lines.join(repeated, "lote_id", "left_semi"))
    )


def rejection_reason() -> Column:
    """'anio', 'estado' or 'anio,estado' for lines that cannot enter the fact, else NULL."""
    no_year = F.col("anio").isNull()
    no_state = F.col("estado").isNull() | (F.col("estado") == "")
    return (
        F.when(no_year & no_state, F.lit("anio,estado"))
        .when(no_year, F.lit("anio"))
        .when(no_state, F.lit("estado"))
    )


def accepted(conformed: DataFrame) -> DataFrame:
    """Conformed lines that can enter the fact (year and state present)."""
    return conformed.where(rejection_reason().isNull())


def rejected(conformed: DataFrame) -> DataFrame:
    """Conformed lines that cannot enter the fact, with the reason and their births."""
    return conformed.select(
        "lote_id", "fila", rejection_reason().alias("motivo"), "total_nacimientos"
    ).where(F.col("motivo").isNotNull())


def feed_conform(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed feed of the landing table in ``folder``."""
    return conform_feed(spread(read_feed(spark, folder)))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine conformed lines missing their year or state; return the quarantine table.

    Only the five columns the rejection rule needs are read from the feed,
    and only rejected lines reach the de-duplication shuffle.
    """
    raw = spread(read_feed(spark, folder)).select("lote_id", "fila", "anio", "estado", "total_nacimientos")
    lines = raw.select(
        F.col("lote_id").cast("bigint").alias("lote_id"),
        F.col("fila").cast("int").alias("fila"),
        year_value("anio").alias("anio"),
        strip_ws("estado").alias("estado"),
        count_value("total_nacimientos").alias("total_nacimientos"),
    )
    quarantine = rejected(lines).distinct()
    return replace_table(quarantine, warehouse_table_path(spark, "feed_rejects"))


# ---------------------------------------------------------------- cleaning audits

def _raw_value_lines(raw: DataFrame, column: str) -> DataFrame:
    """(raw, lineas): each distinct raw value and the distinct lines carrying it.

    Only files that repeat lines are de-duplicated; the per-value count then uses
    partial aggregation, so a hot value sends one partial count per task.
    """
    lines = without_copies(raw, raw.select("lote_id", "fila", F.col(column).alias("raw")))
    return lines.groupBy("raw").agg(F.count(F.lit(1)).alias("lineas"))


def education_recode(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw education spelling with its conformed label and level."""
    counts = _raw_value_lines(read_feed(spark, folder), "escolaridad")
    label, level = education_label_and_level("raw")
    return counts.select("raw", label.alias("escolaridad"), level.alias("nivel_escolar"), "lineas")


def teen_flag_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw teen-flag spelling with the boolean the load reads from it."""
    counts = _raw_value_lines(read_feed(spark, folder), "is_adolescente")
    return counts.select("raw", teen_flag("raw").alias("is_adolescente"), "lineas")


LABEL_RULES = {
    "grupo_edad": lambda c: padded_label(c, cat.UNSPECIFIED),
    "estado_civil": lambda c: capitalized_label(c),
    "tipo_parto": lambda c: capitalized_label(c),
    "institucion": lambda c: padded_label(c, cat.UNSPECIFIED),
    "lugar_parto": lambda c: padded_label(c, cat.DEFAULT_PLACE),
}


def label_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw label of the five label columns is cleaned.

    The five columns are unpivoted with ``stack`` in one pass over the
    feed, so the table is scanned once whatever the number of columns.
    """
    cols = list(LABEL_RULES)
    feed = read_feed(spark, folder)
    raw = without_copies(feed, feed.select("lote_id", "fila", *cols))
    stacked = raw.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("raw")) for c in cols])
        )
    )
    counts = stacked.groupBy("columna", "raw").agg(F.count(F.lit(1)).alias("lineas"))
    limpio = F.when(F.lit(False), F.lit(None).cast("string"))
    for c, rule in LABEL_RULES.items():
        limpio = limpio.when(F.col("columna") == c, rule(F.col("raw")))
    return counts.select("columna", "raw", limpio.alias("limpio"), "lineas")


def state_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw state spelling resolved to catalogue code, abbreviation, region and zone."""
    counts = _raw_value_lines(read_feed(spark, folder), "estado")
    catalog = read_table(spark, folder, "state_catalog")
    named = counts.withColumn("nombre_estado", strip_ws("raw"))
    return enrich_state(named, catalog, "nombre_estado").select(
        "raw", "nombre_estado", "clave_inegi", "abreviatura", "region", "zona", "lineas"
    )


def enrich_state(df: DataFrame, catalog: DataFrame, name_col: str) -> DataFrame:
    """Left-join catalogue geography on an exact state name, with the fallback.

    The catalogue is a fixed, small lookup table; it is broadcast.
    """
    geo = catalog.select(
        F.col("nombre").alias("_nombre"),
        F.col("clave").alias("clave_inegi"),
        "abreviatura",
        F.col("region").alias("_region"),
        F.col("zona").alias("_zona"),
    )
    joined = df.join(F.broadcast(geo), F.col(name_col) == F.col("_nombre"), "left")
    region = F.coalesce("_region", F.lit(cat.FALLBACK_REGION))
    return joined.withColumn("region", region).withColumn(
        "zona", F.coalesce("_zona", zone_from_region(region))
    ).drop("_nombre", "_region", "_zona")


def period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each conformed year of the feed with its decade and both period labels."""
    years = read_feed(spark, folder).select(year_value("anio").alias("anio")).where(
        F.col("anio").isNotNull()
    ).distinct()
    return years.select(
        "anio",
        decade_label("anio").alias("decada"),
        period_label("anio", cat.LOAD_PERIODS).alias("periodo_carga"),
        period_label("anio", cat.DASHBOARD_PERIODS).alias("periodo_tablero"),
    )


def numeric_cast(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw year and count spelling becomes a number."""
    feed = read_feed(spark, folder)
    raw = without_copies(feed, feed.select("lote_id", "fila", "anio", "total_nacimientos"))
    stacked = raw.select(
        F.inline(
            F.array(
                F.struct(F.lit("anio").alias("columna"), F.col("anio").alias("raw")),
                F.struct(
                    F.lit("total_nacimientos").alias("columna"),
                    F.col("total_nacimientos").alias("raw"),
                ),
            )
        )
    )
    counts = stacked.groupBy("columna", "raw").agg(F.count(F.lit(1)).alias("lineas"))
    valor = F.when(F.col("columna") == "anio", parse_truncated("raw", "bigint")).otherwise(
        count_value("raw")
    )
    return counts.select("columna", "raw", valor.alias("valor"), "lineas")


def age_band_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age band and teen flag derived from each raw mother's age spelling."""
    counts = _raw_value_lines(read_feed(spark, folder), "edad_madre")
    age = strip_ws("raw").try_cast("double")
    band, teen = age_band(age)
    return counts.select("raw", band.alias("grupo_edad"), teen.alias("is_adolescente"), "lineas")


# ---------------------------------------------------------------- DuckDB statements
# Independent statements of the same rules for DuckDB, over views named as
# the tables.  The tests compare the Spark jobs above with them.

_WS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num_sql(expr: str, to: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({_strip_sql(expr)} AS DECIMAL(38,18))) AS {to})"


def _cap_sql(expr: str) -> str:
    s = _strip_sql(expr)
    return f"COALESCE(upper(substr({s}, 1, 1)) || lower(substr({s}, 2)), 'No especificado')"


def _edu_sql(expr: str) -> tuple[str, str]:
    s = _strip_sql(expr)
    k = f"lower({s})"
    label = (
        f"CASE WHEN {k} IS NULL OR {k} = 'no especificado' THEN 'Secundaria' "
        f"WHEN {k} = 'sin escolaridad' THEN 'Sin escolaridad' WHEN {k} = 'primaria' THEN 'Primaria' "
        f"WHEN {k} = 'secundaria' THEN 'Secundaria' WHEN {k} = 'media superior' THEN 'Media superior' "
        f"WHEN {k} = 'superior' THEN 'Superior' ELSE {s} END"
    )
    level = (
        f"CASE WHEN {k} = 'sin escolaridad' THEN 0 WHEN {k} = 'primaria' THEN 1 "
        f"WHEN {k} = 'media superior' THEN 3 WHEN {k} = 'superior' THEN 4 ELSE 2 END"
    )
    return label, level


_EDU_LABEL_SQL, _EDU_LEVEL_SQL = _edu_sql("escolaridad")

FEED_CONFORM_SQL = f"""
SELECT lote_id, fila,
       {_num_sql('anio', 'INTEGER')} AS anio,
       {_strip_sql('estado')} AS estado,
       COALESCE({_strip_sql('grupo_edad')}, 'No especificado') AS grupo_edad,
       COALESCE(lower(is_adolescente) IN ('true', '1', 'yes'), false) AS is_adolescente,
       {_EDU_LABEL_SQL} AS escolaridad,
       CAST({_EDU_LEVEL_SQL} AS INTEGER) AS nivel_escolar,
       {_cap_sql('estado_civil')} AS estado_civil,
       {_cap_sql('tipo_parto')} AS tipo_parto,
       COALESCE({_strip_sql('institucion')}, 'No especificado') AS institucion,
       COALESCE({_strip_sql('lugar_parto')}, 'Hospital') AS lugar_parto,
       COALESCE({_num_sql('total_nacimientos', 'BIGINT')}, 0) AS total_nacimientos
FROM (SELECT DISTINCT ON (lote_id, fila) * FROM birth_feed)
"""

FEED_REJECTS_SQL = f"""
SELECT lote_id, fila,
       CASE WHEN anio IS NULL AND (estado IS NULL OR estado = '') THEN 'anio,estado'
            WHEN anio IS NULL THEN 'anio' ELSE 'estado' END AS motivo,
       total_nacimientos
FROM ({FEED_CONFORM_SQL})
WHERE anio IS NULL OR estado IS NULL OR estado = ''
"""

EDUCATION_RECODE_SQL = f"""
SELECT escolaridad AS raw, {_edu_sql('escolaridad')[0]} AS escolaridad,
       CAST({_edu_sql('escolaridad')[1]} AS INTEGER) AS nivel_escolar,
       CAST(COUNT(*) AS BIGINT) AS lineas
FROM (SELECT DISTINCT ON (lote_id, fila) * FROM birth_feed)
GROUP BY escolaridad
"""

TEEN_FLAG_PARSE_SQL = """
SELECT is_adolescente AS raw, COALESCE(lower(is_adolescente) IN ('true', '1', 'yes'), false) AS is_adolescente,
       CAST(COUNT(*) AS BIGINT) AS lineas
FROM (SELECT DISTINCT ON (lote_id, fila) * FROM birth_feed)
GROUP BY is_adolescente
"""

LABEL_CLEANING_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS columna, {c} AS raw, {rule} AS limpio, CAST(COUNT(*) AS BIGINT) AS lineas
FROM (SELECT DISTINCT ON (lote_id, fila) * FROM birth_feed) GROUP BY {c}"""
    for c, rule in [
        ("grupo_edad", f"COALESCE({_strip_sql('grupo_edad')}, 'No especificado')"),
        ("estado_civil", _cap_sql("estado_civil")),
        ("tipo_parto", _cap_sql("tipo_parto")),
        ("institucion", f"COALESCE({_strip_sql('institucion')}, 'No especificado')"),
        ("lugar_parto", f"COALESCE({_strip_sql('lugar_parto')}, 'Hospital')"),
    ]
)

STATE_REGION_LOOKUP_SQL = f"""
WITH v AS (
  SELECT estado AS raw, CAST(COUNT(*) AS BIGINT) AS lineas
  FROM (SELECT DISTINCT ON (lote_id, fila) * FROM birth_feed) GROUP BY estado
)
SELECT v.raw, {_strip_sql('v.raw')} AS nombre_estado, c.clave AS clave_inegi, c.abreviatura,
       COALESCE(c.region, 'Centro') AS region, COALESCE(c.zona, 'centro') AS zona, v.lineas
FROM v LEFT JOIN state_catalog c ON c.nombre = {_strip_sql('v.raw')}
"""

PERIOD_LABELS_SQL = f"""
SELECT DISTINCT anio,
       CAST(CAST(floor(anio / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decada,
       CASE WHEN anio <= 2014 THEN 'Primera mitad (2010-2014)' ELSE 'Segunda mitad (2015-2018)' END AS periodo_carga,
       CASE WHEN anio <= 2014 THEN '2010–2014' ELSE '2015–2018' END AS periodo_tablero
FROM (SELECT {_num_sql('anio', 'INTEGER')} AS anio FROM birth_feed)
WHERE anio IS NOT NULL
"""

NUMERIC_CAST_SQL = f"""
SELECT 'anio' AS columna, anio AS raw, {_num_sql('anio', 'BIGINT')} AS valor, CAST(COUNT(*) AS BIGINT) AS lineas
FROM (SELECT DISTINCT ON (lote_id, fila) * FROM birth_feed) GROUP BY anio
UNION ALL
SELECT 'total_nacimientos', total_nacimientos, COALESCE({_num_sql('total_nacimientos', 'BIGINT')}, 0),
       CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT ON (lote_id, fila) * FROM birth_feed) GROUP BY total_nacimientos
"""

AGE_BAND_BY_AGE_SQL = f"""
WITH v AS (
  SELECT edad_madre AS raw, TRY_CAST({_strip_sql('edad_madre')} AS DOUBLE) AS a, CAST(COUNT(*) AS BIGINT) AS lineas
  FROM (SELECT DISTINCT ON (lote_id, fila) * FROM birth_feed) GROUP BY edad_madre
), b AS (
  SELECT raw, lineas,
         CASE WHEN a IS NULL OR isnan(a) THEN 'No especificado'
              WHEN a <= -1 OR a >= 100 THEN '35+'
              WHEN a < 15 THEN '< 15' WHEN a < 20 THEN '15-19' WHEN a < 25 THEN '20-24'
              WHEN a < 30 THEN '25-29' WHEN a < 35 THEN '30-34' ELSE '35+' END AS grupo_edad
  FROM v
)
SELECT raw, grupo_edad, grupo_edad IN ('< 15', '15-19') AS is_adolescente, lineas FROM b
"""
