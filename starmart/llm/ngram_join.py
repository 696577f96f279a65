"""Exact Jaccard join of texts on their word n-grams, by vertical partitioning.

All n-grams have one global order, that of their hashes, which is cut into
fragments.  Two sets that are alike enough differ in fewer n-grams than
there are fragments, so some fragments are the same in both, and one is even
when each set leaves out its lightest, which texts share by chance: texts that
share a whole fragment are gathered into clusters, and no link can run between
clusters.  Inside a cluster the overlap of every two sets is
counted fragment by fragment and summed, which gives their exact likeness.

Equal sets are joined first and compared once, large clusters are cut by set
size and compared block by block in separate tasks, each with blocks of like
sizes only, and a task returns only as many links as connect its texts, never
all pairs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import connected_components, named, read_table, whole_text
from starmart.session import cut_lineage

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
REMEMBERED_WORDS = 100_000
SLICE_ROWS = 256
# Size classes grow by this factor; sets of one class use the same fragments.
SIZE_STEP = 1.5
BLOCK = 1000
# Blocks are numbered within their size class, which has fewer than this.
CLASS_BLOCKS = 1 << 32
# Texts of small clusters that one task call compares together.
CALL_ROWS = 2000
CELLS = 4_000_000
# 64-bit words of the bit field that tells texts in clusters from others (2 MB).
FILTER_WORDS = 1 << 18


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_set(text: str, n: int, hashes: dict[bytes, int]) -> np.ndarray:
    """The text's distinct word n-grams as ascending hashes.

    A-Z are lower-cased; a text of fewer than ``n`` words has its whole
    sequence as one n-gram, a text without words has none.
    """
    words = WORD.findall(text.encode("utf-8", "surrogatepass").lower())
    if not words:
        return np.empty(0, np.uint64)
    words = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        grams = _mix(grams * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(grams)])
    return np.unique(grams)


def _heaviest_fragments(grams: np.ndarray, family: int, differing: int) -> np.ndarray:
    """Keys of the set's fragments without the lightest.

    Two sets that differ in at most ``differing`` n-grams have more equal fragments than are left
    out here.  Both leave out by the same order, so they share the last equal one in it.
    """
    count = differing + differing // 4 + 1
    fragment = (((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.diff(fragment, prepend=-1))
    sums = np.zeros(count, np.uint64)
    sums[fragment[starts]] = np.add.reduceat(_mix(grams), starts)
    keys = _mix(_mix(sums) + np.arange(count, dtype=np.uint64) * np.uint64(256) + np.uint64(family))
    return keys[np.lexsort((keys, np.bincount(fragment, minlength=count)))[count - differing - 1 :]]


def fragment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the set's fragments: two sets with a likeness of ``percent`` or more share at least one.

    Sets of one size class share a key of that class, sets on both sides of a class's end one of that end.
    """
    size, step = len(grams), max(SIZE_STEP, 100 / percent)
    if not size:
        return np.empty(0, np.uint64)
    own = 0
    while int(step ** (own + 1)) < size:
        own += 1
    below, largest = int(step**own), int(step ** (own + 1))
    most_differing = lambda both_sizes: both_sizes * (100 - percent) // (100 + percent)
    keys = [_heaviest_fragments(grams, 2 * own, most_differing(2 * largest))]
    if size * 100 >= (largest + 1) * percent:
        keys.append(_heaviest_fragments(grams, 2 * own + 1, most_differing(largest + largest * 100 // percent)))
    if own and below * 100 >= size * percent:
        keys.append(_heaviest_fragments(grams, 2 * own - 1, most_differing(below + below * 100 // percent)))
    return np.concatenate(keys)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared n-grams of every left and right set: counted per fragment of the global order, then summed."""
    grams = np.concatenate(left + right)
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    values, places, counts = np.unique(grams, return_inverse=True, return_counts=True)
    shared = counts > 1
    places, rows = (np.cumsum(shared) - 1)[places[shared[places]]], rows[shared[places]]
    order = np.argsort(places, kind="stable")
    places, rows = places[order], rows[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = max(1, CELLS // (len(left) + len(right)))
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(places, [start, start + width])
        part = np.zeros((len(left) + len(right), width), np.float32)
        part[rows[low:high], places[low:high] - start] = 1
        total += part[: len(left)] @ part[len(left) :].T
    return total.astype(np.int64)


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which left and right sets are alike by ``percent`` or more."""
    both = overlaps(left, right)
    union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :] - both
    return 100 * both >= percent * union


def _spanning_links(ids_a: np.ndarray, ids_b: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Each text with the smallest one it is connected to by the links of this matrix."""
    a, b = ids_a.copy(), ids_b.copy()
    most = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(linked, a[:, None], most).min(axis=0))
        new_a = np.minimum(a, np.where(linked, new_b[None, :], most).min(axis=1))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    return [(i, j) for i, j in zip([*ids_a, *ids_b], [*a, *b], strict=True) if i != j]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that a task holds few texts and results at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _sketch(docs: DataFrame, n: int, percent: int | None = None) -> DataFrame:
    """Per document its set size and a digest of the set; with ``percent`` also its fragment keys."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            sets = [gram_set(t, n, hashes) for t in part["text"].to_pylist()]
            found = {
                "doc_id": part["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": pa.array([int(_mix(s).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                "set_b": pa.array([int(_mix(s + np.uint64(1)).sum().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
            }
            if percent is not None:
                found["keys"] = pa.array([fragment_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(found)

    return docs.mapInArrow(run, schema if percent is None else f"{schema}, keys array<long>")


def _size_class(size: Column, percent: int) -> Column:
    """Sets that are alike enough are of the same or of neighbouring classes."""
    return F.floor(F.log(size) / math.log(100.01 / percent))


def size_blocks(sizes: DataFrame, percent: int) -> DataFrame:
    """The size classes of large clusters, each with its number of blocks and those of the classes below and above.

    ``sizes`` has the cluster and n_shingles of every text to compare.
    """
    classes = sizes.groupBy("cluster", _size_class(F.col("n_shingles"), percent).alias("class")).agg(F.count("*").alias("n"))
    order = Window.partitionBy("cluster").orderBy("class")
    blocks = F.expr(f"n div {BLOCK} + 1")
    beside = lambda step: F.when(F.lag("class", step).over(order) == F.col("class") - step, F.lag(blocks, step).over(order))
    counted = classes.select(
        "cluster", "class", blocks.alias("own"), beside(1).alias("below"), beside(-1).alias("above"),
        F.sum("n").over(Window.partitionBy("cluster")).alias("total"),
    )
    return cut_lineage(counted.where(F.col("total") > BLOCK).drop("total"))


def compare_clusters(members: DataFrame, blocks: DataFrame, calls: int, n: int, percent: int) -> DataFrame:
    """Links between the texts of each cluster; ``members`` has doc_id, cluster and text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            found = [gram_set(t, n, hashes) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "cluster": part["cluster"], "doc_id": part["doc_id"], "size": pa.array([len(g) for g in found], pa.int64()),
                "grams": pa.array([g.tobytes() for g in found], pa.binary()),
            })

    def links(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, one, other), part in group.groupby(["cluster", "one", "other"]):
            grams = [np.frombuffer(g, np.uint64) for g in part["grams"]]
            ids, block = part["doc_id"].to_numpy(np.int64), part["block"].to_numpy()
            a, b = np.flatnonzero(block == one), np.flatnonzero(block == other)
            if len(a) and len(b):
                found += _spanning_links(ids[a], ids[b], linked_pairs([grams[i] for i in a], [grams[i] for i in b], percent))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    prepared = members.select("cluster", "doc_id", "text").mapInArrow(sets, "cluster long, doc_id long, size long, grams binary")
    classed = prepared.where("size > 0").withColumn("class", _size_class(F.col("size"), percent))
    placed = classed.join(blocks, ["cluster", "class"], "left")
    block_of = lambda step, number: (F.col("class") + step) * CLASS_BLOCKS + number
    all_of = lambda step, count: F.when(F.col(count) > 0, F.transform(
        F.sequence(F.lit(0).cast("long"), F.col(count) - 1), lambda i: block_of(step, i)
    )).otherwise(F.array().cast("array<bigint>"))
    is_large = F.col("own").isNotNull()
    own = F.when(is_large, block_of(0, F.pmod(F.xxhash64("doc_id"), F.col("own")))).otherwise(0)
    met = F.when(is_large, F.concat(all_of(-1, "below"), all_of(0, "own"), all_of(1, "above"))).otherwise(F.array(F.lit(0).cast("long")))
    with_others = placed.select("cluster", "doc_id", "grams", own.alias("block"), is_large.alias("large"), F.explode(met).alias("with")).select(
        "cluster", "doc_id", "grams", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "large"
    )
    call = F.when(F.col("large"), F.xxhash64("cluster", "one", "other")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(calls)))
    return with_others.withColumn("call", call).drop("large").groupBy("call").applyInPandas(links, "a long, b long")


def may_be_among(ids: DataFrame) -> Column:
    """Whether a row's ``doc_id`` may be among ``ids``: true for all that are, and for few others.

    The ids are folded into a bit field of fixed size, so rows can be told apart where they are.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_WORDS * 64))
    words = ids.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")
    )
    found = words.toPandas()
    field = np.zeros(FILTER_WORDS, np.int64)
    field[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = ids.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("boolean")
    def listed(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series((shared.value[at // 64] >> (at % 64)) & 1 == 1)

    return listed(place)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ids may be among ``ids``, so that their texts alone go into the join that follows."""
    return docs.where(may_be_among(ids))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ids aren't among ``ids``; nearly all of them stay where they are."""
    listed = may_be_among(ids)
    columns = [named(c) for c in docs.columns]
    return docs.where(~listed).union(docs.where(listed).join(ids, "doc_id", "left_anti").select(*columns))


def group_alike(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when their sets of distinct word ``n``-grams have a
    Jaccard likeness of at least ``percent`` hundredths; a component is
    named by the smallest id that links lead to.  Ids are whole numbers
    that name a document; if rows share an id, the links of each hold for
    all.  A null text counts as empty; texts without words link with nothing and form
    components of their own.  Rows without an id aren't linked and have no
    component.  Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(named(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text"))
    sketches = cut_lineage(_sketch(docs, n))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    equal = cut_lineage(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")))
    # The fragment keys of a text take about as much room as the text. They are made on the way into the one
    # shuffle that needs them, and only texts that may be copies are joined with the list of copies.
    same = ["doc_id", "set_a", "set_b"]
    copies = cut_lineage(filled.select(*same).join(equal, ["set_a", "set_b"]).where("doc_id <> first_id").select(*same))
    listed, present = may_be_among(copies), docs.where("doc_id is not null")
    keyed = lambda some: _sketch(some, n, percent).select(*same, "keys")
    firsts = keyed(present.where(~listed)).union(keyed(present.where(listed)).join(copies, same, "left_anti").select(*same, "keys"))
    postings = firsts.select("doc_id", F.explode("keys").alias("key"))
    least = F.expr("min(doc_id) over (partition by key)")
    clusters = connected_components(postings.select(F.col("doc_id").alias("a"), least.alias("b")).where("a <> b"))
    clusters = cut_lineage(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")))
    blocks = size_blocks(filled.select("doc_id", "n_shingles").join(clusters, "doc_id"), percent)
    members = rows_of(docs, clusters).join(clusters, "doc_id")
    links = compare_clusters(members, blocks, clusters.count() // CALL_ROWS + 1, n, percent)
    linked = connected_components(links).withColumnRenamed("node", "first_id")
    groups = equal.join(linked, "first_id", "left").select("set_a", "set_b", F.coalesce("component", "first_id").alias("group"))
    named_groups = sketches.join(groups, ["set_a", "set_b"], "left")
    return named_groups.select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without the near copies of a document with a smaller id; columns stay as they are.

    Of rows with the same id and text one stays.  Rows that share an id but not the text stay or go together, and
    rows without an id always stay.
    """
    copies = group_alike(docs, n, percent).where("doc_id <> component_id").select("doc_id")
    kept = without(docs, cut_lineage(copies))
    texts = docs.where("doc_id is not null").groupBy("doc_id", F.xxhash64("text").alias("content")).count()
    repeated = cut_lineage(texts.where("count > 1").select("doc_id").distinct())
    if repeated.isEmpty():
        return kept
    once = rows_of(kept, repeated).join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return without(kept, repeated).union(once.select(*[named(c) for c in docs.columns]))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents grouped by links of 90 % or more on three-word shingles."""
    return group_alike(read_table(spark, folder, "documents"), n=3, percent=90)
