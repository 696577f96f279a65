"""Document quality rules judged per document and per host.

Every text is measured by a few counts, two of which give a plain verdict.
A host (the site or feed a document came from) is judged by the share of
its documents that fail: the share is shrunk towards that of all hosts by
a beta prior fitted to the hosts themselves, so a host with three
documents isn't condemned by two bad ones.  All documents of a host
beyond the limit are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import WHITE_SPACE, WORD, hashed_grams, let, named, read_table, whole_text
from starmart.session import cut_lineage

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
WINDOW = 3
# A host whose shrunk failure rate is above this share is rejected as a whole.
MOST_FAILING = 0.5


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in ``words``."""

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def from_sorted(order: Column) -> Column:
        same = lambda x, other: F.coalesce(F.get(order, other)["gram"] == x["gram"], F.lit(False))
        again = F.filter(order, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(F.sort_array(F.transform(again, lambda x: x["at"])), covered)

    def from_grams(grams: Column) -> Column:
        order = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(order, from_sorted))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(hashed_grams(words, WINDOW), from_grams))


def _repeated_lines(text: Column) -> Column:
    filled = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    return let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def measure_text(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``quality``: the text's counts and ``base_failed``.

    The struct holds ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in repeated three-word windows) and
    ``base_failed``.  A null text counts as empty, has no words and fails.
    """
    whole = whole_text(text)
    counts = df.withColumn(
        "quality",
        let(
            F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(F.translate(whole, WHITE_SPACE, "")).cast("long").alias("word_chars"),
                (F.char_length(whole) - F.char_length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                _repeated_lines(whole).cast("long").alias("n_dup_lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        ),
    )
    n, again = F.col("quality.n_words"), F.col("quality.n_repeat_words")
    failed = (n < LEAST_WORDS) | (again * 100 > n * MOST_REPEATED_PERCENT)
    return counts.withColumn("quality", F.col("quality").withField("base_failed", failed))


def rejected_hosts(judged: DataFrame, host: str, failed: Column, most_failing: float = MOST_FAILING) -> DataFrame:
    """``host`` and ``failure_rate`` (shrunk) of the hosts to reject.

    The beta prior is fitted by moments to the hosts' own rates; with fewer
    than two hosts, or none that differ, it is uniform.  Documents without a host
    share the null host.  Only the prior's two sums reach the driver.
    """
    hosts = cut_lineage(judged.groupBy(named(host).alias("host")).agg(
        F.count("*").alias("documents"), F.sum(failed.cast("long")).alias("failures")
    ))
    rate = F.col("failures") / F.col("documents")
    fit = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread")).first()
    mean, spread = fit["mean"], fit["spread"]
    weight = mean * (1 - mean) / spread - 1 if spread else 0
    alpha, beta = (mean * weight, (1 - mean) * weight) if weight > 0 else (1.0, 1.0)
    shrunk = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return cut_lineage(hosts.select("host", shrunk.alias("failure_rate")).where(F.col("failure_rate") > most_failing))


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules and whose host isn't rejected, with unchanged columns."""
    # Written once, as measuring costs far more than reading the documents again.
    measured = cut_lineage(measure_text(docs.withColumnRenamed("quality", "quality_of_input"), text))
    failed = F.col("quality.base_failed")
    bad = rejected_hosts(measured, host, failed)
    # Renamed, as the documents' own column may be called host as well.
    listed = bad.select(F.col("host").alias("rejected host"))
    kept = measured.where(~failed).join(listed, named(host).eqNullSafe(named("rejected host")), "left_anti").drop("quality")
    return kept.withColumnRenamed("quality_of_input", "quality")


def document_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, base verdict and final verdict of every document."""
    judged = cut_lineage(measure_text(docs.select("doc_id", "source", "text")).select("doc_id", "source", "quality.*"))
    bad = rejected_hosts(judged, "source", F.col("base_failed"))
    return judged.join(bad, judged["source"].eqNullSafe(bad["host"]), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("failure_rate").isNull()).alias("kept"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every whole document."""
    return document_verdicts(read_table(spark, folder, "documents"))
