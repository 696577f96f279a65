"""Groups spellings of a word: each rare word with a far more frequent one that is one letter away.

Two words one error apart share the first or the last half of either.  Words
therefore meet where they share their first or their last letters, each such
place builds a two-way full-text index of its words, and every word is searched
for with one half matched exactly and one error allowed in the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import whole_text
from starmart.llm.fm_index import WordIndex, one_error_away
from starmart.session import cut_lineage

SHORTEST = 7
WORD = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")
# Distinct words a task counts before it hands them on.
COUNTED_WORDS = 200_000
SLICE_ROWS = 256
# Words of one index; more that share their first or last letters are dealt over several.
INDEX_WORDS = 50_000


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its number of occurrences, over all whole texts.

    A word is a maximal run of at least 7 letters of ``[A-Za-zÀ-ÿ]``, with A-Z lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                for found in batch["text"].slice(start, SLICE_ROWS).to_pylist():
                    counts.update(WORD.findall(found.encode().lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = docs.select(whole_text(text).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _meeting_places(words: DataFrame, index_words: int) -> DataFrame:
    """Every word at the places where words one error away from it are: once by its first letters, once by its last.

    A place that more than ``index_words`` words share becomes a grid: each
    cell searches one part of the words in the index of another.
    """
    calls = words.count() // index_words + 1
    ends = F.array(
        F.struct(F.lit(True).alias("from_start"), F.substring("word", 1, SHORTEST // 2).alias("shared")),
        F.struct(F.lit(False).alias("from_start"), F.substring("word", SHORTEST // 2 - SHORTEST, SHORTEST - SHORTEST // 2).alias("shared")),
    )
    keyed = words.select("word", "n", F.inline(ends))
    # At most two rows for every index_words words.
    crowded = keyed.groupBy("from_start", "shared").agg(F.expr(f"count(*) div {index_words} + 1").alias("parts")).where("parts > 1")
    placed = keyed.join(F.broadcast(crowded), ["from_start", "shared"], "left").fillna(1, ["parts"])
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    cell = lambda asking, indexed, is_asking, is_indexed: F.struct(
        asking.alias("asking"), indexed.alias("indexed"), is_asking.alias("is_asking"), is_indexed.alias("is_indexed")
    )
    cells = F.concat(
        F.transform(everywhere, lambda j: cell(own, j, F.lit(True), j == own)),
        F.transform(F.filter(everywhere, lambda i: i != own), lambda i: cell(i, own, F.lit(False), F.lit(True))),
    )
    call = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("shared"), F.lit(calls))).otherwise(F.xxhash64("shared", "asking", "indexed"))
    return placed.select("from_start", "shared", "parts", "word", "n", F.inline(cells)).select("from_start", call.alias("call"), "word", "n", "is_asking", "is_indexed")


def _search(place: pd.DataFrame) -> pd.DataFrame:
    """For each asking word of a place, how many indexed words are near it, and the most frequent of them."""
    from_start = bool(place["from_start"].iloc[0])
    turned = (lambda w: w[::-1]) if from_start else (lambda w: w)
    place = place.assign(key=[turned(w.encode("latin-1")) for w in place["word"]]).sort_values("key")
    asking, indexed = place[place["is_asking"]], place[place["is_indexed"]]
    if not len(asking) or not len(indexed):
        return pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})
    one, other = one_error_away(WordIndex(list(indexed["key"])), list(asking["key"]), middle_errs=from_start)
    word, near = asking["word"].to_numpy()[one], indexed["word"].to_numpy()[other]
    pairs = pd.DataFrame({"word": word, "form": near, "form_n": indexed["n"].to_numpy()[other]})
    if not from_start:  # those that share their first half are found from the start
        pairs = pairs[np.array([not b.startswith(a[: len(a) // 2]) for a, b in zip(word, near, strict=True)], bool)]
    pairs = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    pairs["n_near"] = pairs.groupby("word")["form"].transform("size")
    return pairs.drop_duplicates("word")[["word", "n_near", "form", "form_n"]]


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms; ``forms`` has word and form."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = cut_lineage(roots.join(beyond, "root", "left"))
        if longer.where("beyond is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("beyond", "root").alias("root"))


def group_spellings(docs: DataFrame, text: str = "text", least: int = 2, ratio: int = 10, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that occurs ``least`` times or more.

    Words are those of ``count_words``.  Two are near if they differ by
    exactly one letter inserted, deleted or replaced; ``n_near`` counts a
    word's near words.  ``form`` is the most frequent of them (of equally
    frequent ones the first in code-point order) if it occurs at least
    ``ratio`` times (2 or more) as often as the word, and null otherwise.  ``root`` is where
    following forms ends, the word itself if it has none.  A null text has
    no words; an empty table gives an empty result; repeated rows count
    each time; other columns are ignored.
    """
    words = cut_lineage(count_words(docs, text).where(F.col("n") >= least))
    places = _meeting_places(words, index_words)
    found = places.groupBy("from_start", "call").applyInPandas(_search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left").withColumn("is_form", F.coalesce(-F.col("best.less") >= F.col("n") * ratio, F.lit(False)))
    judged = cut_lineage(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr("if(is_form, best.form, null)").alias("form"), F.expr("if(is_form, -best.less, null)").alias("form_n"),
    ))
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
