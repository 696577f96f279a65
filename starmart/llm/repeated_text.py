"""Removal of long passages that occur more than once anywhere in the corpus.

Texts are treated as bytes.  Every byte is removed that lies in a string
of ``length`` bytes which also starts anywhere else.  A suffix array finds
such strings, but one over all texts fits no machine, so the strings are first
dealt into shards by their contents: each is named by the smallest hash of the short
substrings inside it, so equal strings meet in the same shard, and neighbouring strings mostly
travel together as one segment.  Names that occur once need no further
look, and equal segments are counted rather than sorted.  What is left is sorted
shard by shard; two neighbours in the sorted order that share ``length`` bytes mark both
as repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import content_key, named, read_table, whole_text
from starmart.llm.suffixes import permuted_common_prefixes, suffix_array
from starmart.session import cut_lineage

LENGTH = 400
# Bytes of the short substrings whose hashes name a string; a multiple of 8.
GRAM = 48
SHARD_BYTES = 1_500_000


def _gram_hashes(data: bytes) -> np.ndarray:
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    count = len(data) - GRAM + 1
    out = np.zeros(count, np.uint64)
    for at in range(0, GRAM, 8):
        out = (out ^ words[at : at + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First starts, numbers of starts and names of the segments that hold all strings of ``length`` bytes."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3
    hashes = _gram_hashes(data)
    low = np.uint64(0xFFFFFFFF)
    # Half of each number is the substring's place, so the leftmost of equal ones is the smallest.
    least = _window_minimum((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1) & low
    starts = np.flatnonzero(np.diff(least, prepend=low))
    return starts, np.diff(starts, append=len(least)), hashes[least[starts]].view(np.int64)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def repeated_starts(pieces: list[bytes], length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each piece the runs (start, end) of starts whose ``length`` bytes start elsewhere too."""
    sizes = np.array([len(p) for p in pieces])
    symbols = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8).astype(np.int64)  # never a byte of UTF-8
    order = suffix_array(symbols)
    previous, common = permuted_common_prefixes(symbols, order)
    ends = np.cumsum(sizes + 1) - 1
    reach = np.repeat(ends, sizes + 1) - np.arange(len(symbols))
    inside = reach >= length
    found = np.flatnonzero((common >= length) & inside)
    repeated = np.zeros(len(symbols), bool)
    repeated[found] = True
    repeated[previous[found]] = True
    begins = ends - sizes
    return [_runs(repeated[b:e]) for b, e in zip(begins, ends, strict=True)]


def _find_segments(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for a, b, text in zip(batch["key_a"], batch["key_b"], batch["text"], strict=True):
                data = text.encode()
                starts, counts, names = segments(data, length)
                if len(starts):
                    view = memoryview(data)
                    contents = [xxhash.xxh3_64_intdigest(view[s : s + n + length - 1]) for s, n in zip(starts.tolist(), counts.tolist(), strict=True)]
                    parts.append(pd.DataFrame({
                        "key_a": a, "key_b": b, "start": starts, "n": counts, "name": names,
                        "content": np.array(contents, np.uint64).view(np.int64),
                    }))
            if parts:
                yield pd.concat(parts)

    return docs.mapInPandas(run, "key_a long, key_b long, start long, n long, name long, content long")


def _sort_shards(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Repeated spans among the ``wanted`` segments, which share names but not contents."""
    shards = int((wanted.agg(F.sum(F.col("n") + length)).first()[0] or 0) // SHARD_BYTES) + 1
    by_text = wanted.groupBy("key_a", "key_b").agg(F.collect_list(F.struct("start", "n", "name")).alias("segments"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for a, b, text, parts in zip(batch["key_a"], batch["key_b"], batch["text"], batch["segments"], strict=True):
                data = text.encode()
                rows += [(p["name"] % shards, a, b, p["start"], data[p["start"] : p["start"] + p["n"] + length - 1]) for p in parts]
            yield pd.DataFrame(rows, columns=["shard", "key_a", "key_b", "start", "piece"])

    def sort(shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        runs = repeated_starts([bytes(p) for p in shard["piece"]], length)
        for a, b, start, (begins, ends) in zip(shard["key_a"], shard["key_b"], shard["start"], runs, strict=True):
            out += [(a, b, start + i, start + j - 1 + length) for i, j in zip(begins.tolist(), ends.tolist(), strict=True)]
        return pd.DataFrame(out, columns=["key_a", "key_b", "start", "end"], dtype="int64")

    pieces = docs.join(by_text, ["key_a", "key_b"]).select("key_a", "key_b", "text", "segments")
    pieces = pieces.mapInPandas(cut, "shard long, key_a long, key_b long, start long, piece binary")
    return pieces.groupBy("shard").applyInPandas(sort, "key_a long, key_b long, start long, end long")


def find_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of repeated bytes per text: ``key_a``, ``key_b``, ``start``, ``end``; they may overlap.

    ``docs`` has the text and the columns of ``content_key``.
    """
    found = cut_lineage(_find_segments(docs, length))
    contents = found.groupBy("name", "content").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("key_a", "key_b", "start", "n")]
    )
    contents = cut_lineage(contents.withColumn("alike", F.expr("count(*) over (partition by name)")).where("copies > 1 or alike > 1"))
    whole = found.join(contents.where("copies > 1").select("name", "content"), ["name", "content"], "left_semi")
    whole = whole.select("key_a", "key_b", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))
    return whole.unionByName(_sort_shards(docs, contents.where("alike > 1"), length))


def remove_repeated(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """``docs`` with ``repeated``: a struct of what is left of the text and what was removed.

    ``kept`` holds the remaining bytes, ``removed`` the maximal removed
    spans (byte positions, end exclusive) and ``n_bytes`` the text's size.
    Whether a string repeats is judged on the texts as they came, copies
    included: all places of a repeated string go.  A null text counts as empty;
    texts shorter than ``length`` bytes stay whole, and an empty table stays empty.  Other
    columns pass through, except one named ``repeated``, which is replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    columns = [named(c) for c in docs.columns if c != "repeated"]
    # Equal rows share a key: their segments are counted twice, and their spans hold for both.
    rows = docs.select(F.struct(*columns).alias("row"), whole_text(text).alias("text"), *content_key(*columns))
    spans = find_repeated(rows.select("key_a", "key_b", "text"), length)
    spans = spans.groupBy("key_a", "key_b").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("kept binary, removed array<struct<start:long,end:long>>, n_bytes long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for whole, marks in zip(texts, found, strict=True):
            data = whole.encode()
            covered = np.zeros(len(data), bool)
            for mark in marks if marks is not None else ():
                covered[mark["start"] : mark["end"]] = True
            begins, ends = _runs(covered)
            kept = np.frombuffer(data, np.uint8)[~covered].tobytes()
            removed = [{"start": s, "end": e} for s, e in zip(begins.tolist(), ends.tolist(), strict=True)]
            out.append((kept, removed, len(data)))
        return pd.DataFrame(out, columns=["kept", "removed", "n_bytes"])

    done = rows.join(spans, ["key_a", "key_b"], "left").select("row", cut("text", "spans").alias("repeated"))
    return done.select("row.*", "repeated")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of 400 bytes or more that occur twice.

    ``text`` is the remaining text; where a cut went through a character, its stray bytes read as U+FFFD.
    """
    docs = remove_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    left = F.octet_length("repeated.kept")
    return docs.select(
        "doc_id", "repeated.n_bytes", (F.col("repeated.n_bytes") - left).cast("long").alias("n_removed"),
        F.size("repeated.removed").cast("long").alias("n_spans"), F.sha2("repeated.kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("repeated.kept").cast("string")).alias("text"),
    )
