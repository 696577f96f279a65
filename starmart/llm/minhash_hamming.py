"""Groups near copies: b-bit min-hash signatures, joined by Hamming distance, confirmed on full sets.

A text's signature has one 16-bit symbol for each of 50 hash functions, and two
texts differ in a symbol about as often as their shingle sets are unlike.  The
signature is cut into 10 chunks of 5 symbols.  If two signatures differ in at most 19
symbols, some chunk has at most one difference (10 chunks with two each
make 20), so it agrees once that symbol is left out.  Each text is therefore filed under
every chunk with each symbol left out in turn: all pairs within 19 meet.
Sets alike by 80 % differ in 10 symbols on average, and the chance that such a
pair meets nowhere is below two in a million.

Texts that meet are first compared with a leader of each meeting place, twice.
That connects nearly all of a large group of near copies with a few comparisons a text.
Places where texts of several groups remain are then compared in full, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import connected_components, named, read_table, whole_text
from starmart.llm.ngram_join import CALL_ROWS, WordHashes, compare_clusters, gram_set, rows_of, size_blocks, slices
from starmart.session import cut_lineage

CHUNKS, CHUNK_SYMBOLS = 10, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
# Pairs that meet are confirmed up to this many different symbols. All pairs up to 19 meet; one in
# a thousand pairs alike by 80 % differs in more, and fewer than one in a million in more than this.
MOST_DIFFERENT = 26
# Times that texts are compared with one leader a place before the rest is compared in full.
LEADER_ROUNDS = 2
# Shingles of compared texts that a task holds (16 MB).
HELD_SHINGLES = 2_000_000
# Shingles hashed at a time, which bounds the work space of long texts.
PIECE = 4096
MULTIPLIERS = np.random.default_rng(12).integers(0, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(grams: np.ndarray) -> np.ndarray:
    """16 bits of the least hash of a set under each hash function."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), PIECE):
        np.minimum(least, np.multiply.outer(MULTIPLIERS, grams[start : start + PIECE]).min(axis=1), out=least)
    mixed = (least ^ (least >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(48)).astype(np.uint16).view(np.int16)


def _sketch(docs: DataFrame, n: int) -> DataFrame:
    """Per document its set size, two sums that name the set, and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            sets = [gram_set(t, n, hashes) for t in part["text"].to_pylist()]
            squares = [int((s * (s >> np.uint64(7))).sum().view(np.int64)) if len(s) else 0 for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array([int(s.sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                "set_b": pa.array(squares, pa.int64()),
                "signature": pa.array([signature(s) for s in sets], pa.list_(pa.int16())),
            })

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, signature array<short>")


def _chunk_keys() -> Column:
    """Where a signature is filed: every chunk with each of its symbols left out in turn."""
    places = [(c * CHUNK_SYMBOLS, left_out) for c in range(CHUNKS) for left_out in range(CHUNK_SYMBOLS)]
    symbols = lambda start, left_out: [F.get("signature", F.lit(start + k)) for k in range(CHUNK_SYMBOLS) if k != left_out]
    return F.array(*[F.xxhash64(F.lit(start + left_out), *symbols(start, left_out)) for start, left_out in places])


class _Sets(dict):
    """Shingle sets by document, for texts that are compared with many others."""

    def __init__(self, n: int):
        super().__init__()
        self.n, self.hashes, self.held = n, WordHashes(), 0

    def of(self, doc_id: int, text: pa.StringScalar) -> np.ndarray:
        found = self.get(doc_id)
        if found is None:
            found = gram_set(text.as_py(), self.n, self.hashes)
            if self.held + len(found) > HELD_SHINGLES:
                self.clear()
                self.held = 0
            self[doc_id] = found
            self.held += len(found)
        return found


def _shared(one: np.ndarray, other: np.ndarray) -> int:
    """Number of values in both of two ascending arrays."""
    at = np.searchsorted(one, other)
    at[at == len(one)] = 0
    return int(np.count_nonzero(one[at] == other))


def _confirmed(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) with near signatures whose full sets are alike enough."""
    of = lambda end: signatures.select(F.col("doc_id").alias(end), F.col("signature").alias(f"of_{end}"))
    differing = F.size(F.filter(F.zip_with("of_a", "of_b", lambda x, y: x != y), lambda d: d))
    near = cut_lineage(pairs.join(of("a"), "a").join(of("b"), "b").where(differing <= MOST_DIFFERENT).select("a", "b"))
    needed = rows_of(docs, near.select(F.col("a").alias("doc_id")).union(near.select("b")))
    text = lambda end: needed.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Sets(n)
        for part in slices(batches):
            linked = []
            for a, b, text_a, text_b in zip(part["a"].to_pylist(), part["b"].to_pylist(), part["text_a"], part["text_b"], strict=True):
                one, other = sets.of(a, text_a), sets.of(b, text_b)
                both = _shared(one, other)
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return cut_lineage(near.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def _grouped(met: DataFrame, links: DataFrame | None) -> DataFrame:
    """``met`` with the group that the links so far put each text into."""
    if links is None:
        return met.withColumn("group", F.col("doc_id"))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    return met.join(groups, "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("group"))


def _links(signatures: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that connect all texts alike enough."""
    filed = signatures.select("doc_id", F.explode(_chunk_keys()).alias("key"))
    shared = cut_lineage(filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    met = cut_lineage(filed.join(shared, "key"))
    links = None
    for turn in range(LEADER_ROUNDS):
        # The leader of a place is its first text in an order of all texts. Near copies share most of their
        # places, so they find the same few leaders there, however many they are.
        grouped = cut_lineage(_grouped(met, links))
        order = F.struct(F.xxhash64(F.lit(turn), "doc_id"), F.col("doc_id").alias("leader"), F.col("group").alias("led"))
        leaders = cut_lineage(grouped.groupBy("key").agg(F.min(order).alias("first")).select("key", "first.leader", "first.led"))
        pairs = grouped.join(leaders, "key").where("`group` <> led").select(*_ordered("leader", "doc_id")).distinct()
        found = _confirmed(pairs, signatures, docs, n, percent)
        links = found if links is None else links.union(found)
    grouped = cut_lineage(_grouped(met, links))
    sizes = grouped.groupBy("key", "group").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "group")).alias("most")
    mixed = cut_lineage(sizes.groupBy("key").agg(largest, F.count("*").alias("groups")).where("groups > 1").select("key", F.col("most.group").alias("largest")))
    # Texts of these places are gathered and compared block by block, so that no row stands for a pair.
    clusters = connected_components(grouped.join(mixed, "key").select(F.col("doc_id").alias("a"), F.col("largest").alias("b")))
    clusters = cut_lineage(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")))
    blocks = size_blocks(signatures.select("doc_id", "n_shingles").join(clusters, "doc_id"), percent)
    members = rows_of(docs, clusters).join(clusters, "doc_id")
    return links.union(compare_clusters(members, blocks, clusters.count() // CALL_ROWS + 1, n, percent))


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def group_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Two documents link when their sets of distinct word ``n``-grams have a
    Jaccard likeness of at least ``percent`` hundredths (80 or more); a component is
    named by the smallest id that links lead to, and that document is kept.
    A null text counts as empty; texts without words link with nothing.
    Ids are whole numbers; if rows share an id, the links of each hold for
    all and all are marked alike.  Rows without an id aren't linked, have no component and are kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(named(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    sketches = cut_lineage(_sketch(docs, n))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    firsts = F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    equal = cut_lineage(filled.groupBy("set_a", "set_b").agg(firsts).select("set_a", "set_b", "first.*"))
    linked = connected_components(_links(equal.select("doc_id", "n_shingles", "signature"), docs, n, percent))
    groups = equal.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("group")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return sketches.drop("signature").join(groups, ["set_a", "set_b"], "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(named(doc_id) == F.col("component_id"), F.lit(True)))


def mark_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """All documents grouped by links of 80 % or more on two-word shingles."""
    return group_near_copies(read_table(spark, folder, "documents"), n=2)
