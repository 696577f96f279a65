"""Reading delivered feed files: a folder of headed UTF-8 CSV files.

Files differ in header spelling, column order and byte-order mark, and
each record's number inside its file is part of its identity, so the usual
single-header CSV reader does not fit.  Instead, files are read as text
lines (split across tasks like any large file), joined to records where a
quoted value spans lines, numbered within their file, and parsed with
``from_csv`` on the JVM.  Values may hold commas, doubled quotes and line
breaks if they are quoted.  Each file's header is normalised and resolved
against the accepted aliases into a small per-file map of column positions,
which is broadcast (its size is one row per file, checked) and applied to
that file's records.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import catalogs as cat
from starmart.functions.text import strip_ws
from starmart.operators.keys import small_side
from starmart.session import cut_lineage
from starmart.sources.tables import FEED_TEXT_COLUMNS

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true", "lineSep": "\n"}


def normalize_header(c: Column) -> Column:
    """Strip, lower-case, spaces to '_', and fold á é í ó ú ñ to a e i o u n."""
    return F.translate(F.regexp_replace(F.lower(strip_ws(c)), " ", "_"), "áéíóúñ", "aeioun")


def _fields(record: Column, width: int) -> Column:
    """The first ``width`` fields of a record, which is parsed once for all of them."""
    parsed = F.from_csv(record, ", ".join(f"c{i} STRING" for i in range(width)), _CSV_OPTIONS)
    return F.get(F.transform(F.array(parsed), lambda p: F.array(*[p[f"c{i}"] for i in range(width)])), F.lit(0))


def _alias_table(spark: SparkSession) -> DataFrame:
    rows = [
        (canonical, alias, priority)
        for canonical, aliases in cat.FEED_COLUMN_ALIASES.items()
        for priority, alias in enumerate(aliases)
    ]
    return spark.createDataFrame(rows, "columna string, alias string, prioridad int")


def numbered_records(spark: SparkSession, folder: str, file_glob: str = "*.csv") -> DataFrame:
    """Every file's records: ``_file``, ``_pos`` (0 for the header) and ``_line``, the record's text.

    A line with an odd number of quotes opens or closes a quoted value that
    spans lines.  Files are read in splits, so each split's quotes are counted
    first: a running sum over a file's splits (one row each) tells whether a
    split starts inside a quoted value.  Splits without such values or blank
    lines, usually nearly all, are numbered by position and aren't shuffled.
    The lines of the others are numbered in order, one split to a window.

    Lines end with LF or CR LF.  Blank lines between records don't count; within
    quotes they belong to the value.  A byte-order mark before the header is
    removed.  A file whose last quoted value never ends raises ``ValueError``.
    """
    split = ["_file", "_block"]
    quotes = F.char_length("_line") - F.char_length(F.replace("_line", F.lit('"'), F.lit("")))
    # Staged first, so that a recomputation can't renumber the lines.
    lines = cut_lineage(
        spark.read.option("pathGlobFilter", file_glob).option("lineSep", "\n").text(folder).select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("_line"),
        ).withColumns({"_odd": quotes % 2, "_blank": (F.octet_length("_line") <= 4) & F.regexp_like("_line", F.lit(r"^\uFEFF?\r?\z"))})
    )
    earlier_splits = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = cut_lineage(
        lines.groupBy(split)
        .agg(F.min("_id").alias("_first"), F.count("*").alias("_n"), F.sum("_odd").alias("_quotes"), F.max("_blank").alias("_blanks"))
        .withColumn("_open", F.coalesce(F.sum("_quotes").over(earlier_splits), F.lit(0)) % 2)
        .withColumn("_plain", (F.col("_open") == 0) & (F.col("_quotes") == 0) & ~F.col("_blanks"))
    )
    _check_quotes(splits)

    # Records that start up to each line, counted within its split.
    placed = lines.join(small_side(splits.select(*split, "_first", "_open", "_plain")), split)
    plain = placed.where("_plain").select(*split, "_id", "_line", (F.col("_id") - F.col("_first") + 1).alias("_nth"), F.lit(False).alias("_long"))
    up_to_here = Window.partitionBy(split).orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (F.col("_open") + F.sum("_odd").over(up_to_here) - F.col("_odd")) % 2 == 1
    mixed = cut_lineage(
        placed.where("not _plain").withColumn("_inside", inside).where("_inside or not _blank")
        .withColumn("_nth", F.sum((~F.col("_inside")).cast("long")).over(up_to_here))
        .select(*split, "_id", "_line", "_nth", (F.col("_inside") | (F.col("_odd") == 1)).alias("_long"))
    )
    started = splits.join(mixed.groupBy(split).agg(F.max("_nth").alias("_started")), split, "left").select(
        *split, F.when(F.col("_plain"), F.col("_n")).otherwise(F.coalesce("_started", F.lit(0))).alias("_started")
    )
    before = started.select(*split, F.coalesce(F.sum("_started").over(earlier_splits), F.lit(0)).alias("_before"))
    numbered = plain.union(mixed).join(small_side(before), split).withColumn("_pos", F.col("_before") + F.col("_nth") - 1)

    parts = F.sort_array(F.collect_list(F.struct("_block", "_id", "_line")))
    joined = numbered.where("_long").groupBy("_file", "_pos").agg(F.array_join(F.transform(parts, lambda p: p["_line"]), "\n").alias("_line"))
    records = numbered.where("not _long").select("_file", "_pos", "_line").union(joined)
    whole = F.when(F.endswith("_line", F.lit("\r")), F.expr("left(_line, char_length(_line) - 1)")).otherwise(F.col("_line"))
    return records.select("_file", "_pos", F.when(F.col("_pos") == 0, F.regexp_replace(whole, r"^\uFEFF", "")).otherwise(whole).alias("_line"))


def _check_quotes(splits: DataFrame) -> None:
    """Raise when a file ends inside a quoted value."""
    bad = splits.groupBy("_file").agg((F.sum("_quotes") % 2).alias("_open")).where("_open = 1").orderBy("_file").limit(5).collect()
    if bad:
        raise ValueError(f"files with a quoted value that never ends: {[posixpath.basename(r['_file']) for r in bad]}")


def read_feed_csv(spark: SparkSession, folder: str, file_glob: str = "*.csv") -> DataFrame:
    """Raw feed lines (all text) from a folder of delivered CSV files.

    ``lote_id`` is the number in the file name, ``fila`` the number of the
    record after the header, from 1.  Optional columns that a
    file lacks read as NULL; a file missing a required column raises
    ``ValueError`` naming the accepted aliases and the columns it has.
    Empty values and the usual missing-value tokens read as NULL.
    """
    records = numbered_records(spark, folder, file_glob)
    first_records = cut_lineage(records.where(F.col("_pos") == 0))
    # The widest header tells how many fields a record can have.
    commas = F.size(F.split("_line", ","))
    width = first_records.agg(F.max(commas)).first()[0] or 1
    headers = first_records.select(
        "_file", F.posexplode(_fields(F.col("_line"), width)).alias("_idx", "_name")
    ).where(F.col("_name").isNotNull()).withColumn("alias", normalize_header(F.col("_name")))
    matched = headers.join(F.broadcast(_alias_table(spark)), "alias")
    best = matched.groupBy("_file", "columna").agg(F.min(F.struct("prioridad", "_idx")).alias("_best"))
    resolved = best.groupBy("_file").agg(
        F.map_from_entries(F.collect_list(F.struct("columna", F.col("_best._idx")))).alias("_layout")
    )
    # Every file with a header gets a layout, an empty one if nothing matched.
    layout = first_records.select("_file").join(resolved, "_file", "left").select(
        "_file", F.coalesce("_layout", F.create_map().cast("map<string,int>")).alias("_layout")
    )
    _check_required(headers, layout)

    # A record without quotes has a field between every two commas.
    fields = F.when(F.contains("_line", F.lit('"')), _fields(F.col("_line"), width)).otherwise(F.split("_line", ","))
    data = records.where(F.col("_pos") > 0).select("_file", "_pos", fields.alias("_f"))
    places = F.array(*[F.element_at("_layout", F.lit(c)) for c in FEED_TEXT_COLUMNS])
    placed = data.join(small_side(layout.select("_file", places.alias("_places"))), "_file")

    def value(place: Column) -> Column:
        v = F.get(F.col("_f"), place)
        return F.when(v.isin(cat.CSV_NULL_TOKENS), F.lit(None).cast("string")).otherwise(v)

    # The values are found in a step of their own, so that rules applied to a column don't repeat the search for it.
    found = placed.select("_file", "_pos", F.transform("_places", value).alias("_values"))
    name = F.element_at(F.split("_file", "/"), -1)
    return found.select(
        F.regexp_extract(name, r"(\d+)\.[^.]*$", 1).cast("bigint").alias("lote_id"),
        F.col("_pos").cast("int").alias("fila"),
        *[F.get("_values", F.lit(i)).alias(c) for i, c in enumerate(FEED_TEXT_COLUMNS)],
    )


def _check_required(headers: DataFrame, layout: DataFrame) -> None:
    """Raise when a file lacks a required column (only failing files reach the driver)."""
    required = [c for c in cat.FEED_COLUMN_ALIASES if c not in cat.OPTIONAL_FEED_COLUMNS]
    missing = F.filter(
        F.array(*[F.lit(c) for c in required]),
        lambda c: ~F.array_contains(F.map_keys(F.col("_layout")), c),
    )
    bad = layout.select("_file", missing.alias("_missing")).where(F.size("_missing") > 0).limit(5).collect()
    if bad:
        first = bad[0]
        found = [
            r["_name"] for r in headers.where(F.col("_file") == first["_file"]).orderBy("_idx").collect()
        ]
        wanted = {c: cat.FEED_COLUMN_ALIASES[c] for c in first["_missing"]}
        raise ValueError(
            f"{posixpath.basename(first['_file'])}: missing required columns; accepted names {wanted}; "
            f"columns found {found}"
        )
