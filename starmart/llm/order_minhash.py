"""Fingerprints of texts that tell how alike two texts are, word order included.

A text's k-mers are its runs of three words; the second, third, ...
occurrence of a k-mer counts as an item of its own.  Each item's hash puts
it in one of many bins and ranks it there.  The smallest items of two
neighbouring bins are put back in text order and hashed together.  Two
texts share such a hash only if they share both items in the same order,
so the share of equal hashes falls with the edits between them: a moved
passage counts, not only a changed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import hashed_grams, let, whole_text

GRAM = 3
# Unspaced text is cut into words of at most so many characters.
UNIT = r"[^\x20\x09-\x0D]{1,16}"
# An item is one positive number: 7 bits of bin (two bins a hash), 32 of rank, 24 of position.
BIN_BITS, RANK_BITS, PLACE_BITS = 7, 32, 24


def _pack(hash_: Column, at: Column) -> Column:
    place = F.least(at, F.lit((1 << PLACE_BITS) - 1))
    return F.shiftleft(F.shiftrightunsigned(hash_, PLACE_BITS + 1), PLACE_BITS).bitwiseOR(place.cast("long"))


def _numbered_items(grams: Column) -> Column:
    """The items of k-mers of which some repeat: each run of equal ones is counted through."""

    def runs(order: Column) -> Column:
        begins = F.filter(
            F.sequence(F.lit(0), F.size(order) - 1),
            lambda i: (i == 0) | (F.get(order, i)["gram"] != F.get(order, i - 1)["gram"]),
        )
        return let(begins, lambda starts: F.flatten(F.transform(starts, lambda start, k: F.transform(
            F.slice(order, start + 1, F.coalesce(F.get(starts, k + 1), F.size(order)) - start),
            lambda x, nth: _pack(F.xxhash64(x["gram"], nth), x["at"]),
        ))))

    return let(F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at")))), runs)


def _items(grams: Column) -> Column:
    plain = F.transform(grams, lambda g, i: _pack(F.xxhash64(g, F.lit(0)), i))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), plain).otherwise(_numbered_items(grams))


def _signature(items: Column) -> Column:
    total = BIN_BITS + RANK_BITS + PLACE_BITS
    bin_of = lambda x: F.shiftright(x, total - BIN_BITS)
    hash_of = lambda x: F.shiftright(x, total - BIN_BITS + 1)
    item = lambda x: F.shiftright(x, PLACE_BITS)
    place = lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1)
    smallest = lambda order: F.filter(order, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(order, i - 1))))

    def tuples(least: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            after = F.get(least, i + 1)
            paired = F.coalesce(hash_of(after) == hash_of(x), F.lit(False))
            return (
                F.when((i > 0) & (hash_of(F.get(least, i - 1)) == hash_of(x)), None)
                .when(~paired, F.xxhash64(item(x)))
                .when(place(x) < place(after), F.xxhash64(item(x), item(after)))
                .otherwise(F.xxhash64(item(after), item(x)))
            )

        return F.array_compact(F.transform(least, one))

    return let(F.sort_array(items), lambda order: let(smallest(order), tuples))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: up to 64 hashes of 32 bits in hexadecimal, separated by commas.

    Equal texts have equal fingerprints, whatever white space separates their words.
    A text without words, and null, has the empty fingerprint.  A text of fewer than
    three words counts as one k-mer.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0))
    hashes = let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        let(hashed_grams(w, GRAM), lambda g: _signature(_items(g)))
    ))
    short = lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(0xFFFFFFFF))), 8, "0")
    return F.concat_ws(",", F.transform(hashes, short))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1.

    The share of equal hashes per item of a hash (its square root, as a
    hash holds two).  Two texts without words are alike, such a text and another are not.
    """
    a, b = F.split(one, ","), F.split(other, ",")
    common = F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.sqrt(common))


def fingerprint_texts(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of ``text`` in the column ``name``, which is replaced if it is there."""
    return df.withColumn(name, fingerprint(whole_text(text)))
