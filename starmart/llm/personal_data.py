"""Finding and redacting personal data in texts.

Precise rules find e-mail and IP addresses, card numbers and phone
numbers.  Beyond these, generous patterns propose further spans, which may
overlap.  Those of a known format or after a telling word are always redacted, in a
corpus of any size.  Boosted trees score the others by their format and punctuation, and
thresholds calibrated on held-out candidates decide which to redact.  The trees
learn from the known ones of the corpus itself: a format that nearly always follows a
telling word is redacted without that word too.  What the precise rules find
teaches them nothing, as it needs no second finder.  All
of it is column expressions: the trees become nested conditions.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import bounded_sample, let, named, read_table, whole_text
from starmart.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# Possessive forms: they match what the plain ones do, in linear time on any text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9](?:[ ().-]*+[0-9])++"
BYTE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Proposals: numbers written in groups, and long words of letters and digits.
PROPOSALS = {
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().-]{0,3}+[0-9]){7,}+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
}
# Formats that are known to be secrets, and words that introduce one.
KNOWN_SECRET = r"^AKIA[0-9A-Z]{16}$"
KNOWN_CUE = r"(?i)(password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?$"
# Words that introduce a phone or card number, also in German, French and Spanish.
NUMBER_CUE = (
    r"(?iu)(?<!\p{L})(tel|telephone|telefon|t[eé]l[eé]phone|tel[eé]fono|phone|mobile|handy|m[oó]vil|portable|fax|whatsapp|call(?: (?:me|us))?(?: (?:at|on))?"
    r"|(?:credit|debit|bank)? ?card|kreditkarte|karte|carte|tarjeta)(?:[ -]?(?:number|num|no|nr|nummer|num[eé]ro|n[uú]mero))?[\s.:=#]{0,3}[\"'(]?$"
)
# A date, perhaps with the hour after it, is no phone number even after such a word.
DATE = r"^(?:[12][0-9]{3}([.-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([.-])[0-3]?[0-9]\2[12][0-9]{3})(?: [0-9]{1,2})?$"
BEFORE = 24
# Matches of one text are handled in blocks of so many.
BLOCK = 256
# The telling words are no feature: the trees would learn to reject whatever lacks them.
FEATURES = ("number", "length", "digits", "upper", "lower", "marks", "plus", "assigned", "quoted", "checksum")

# The trees learn from so many candidates of each kind and label, those with the smallest hashes.
SAMPLE_CANDIDATES = 1000
TREES, DEPTH = 8, 3
LEAST_PRECISION = 0.98
LEAST_CONFIRMED = 20


def _before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array, those before it combined (0 for the first).

    Appending to an array copies it, so this goes by blocks: a text with very many matches takes hardly longer for each.
    """
    scan = lambda items: F.aggregate(items, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))
    numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
    blocks = F.transform(numbers, lambda b: scan(F.slice(values, b * BLOCK + 1, F.lit(BLOCK))))

    def joined(found: Column, before: Column) -> Column:
        inside = lambda block, b: F.transform(F.slice(block, F.lit(1), F.size(block) - 1), lambda x: combine(F.get(before, b), x))
        return F.flatten(F.transform(found, inside))

    return let(blocks, lambda found: let(scan(F.transform(found, lambda block: F.element_at(block, -1))), lambda before: joined(found, before)))


def _matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: start and end in characters, the value and the characters before it."""

    def place(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.arrays_zip(found.alias("value"), gaps.alias("gap"))

        def one(pair: Column, at: Column) -> Column:
            start = at + F.char_length(pair["gap"])
            return F.struct(
                start.alias("start"), (start + F.char_length(pair["value"])).alias("end"),
                pair["value"].alias("value"), F.substring(pair["gap"], -BEFORE, BEFORE).alias("before"),
            )

        def placed(pairs: Column) -> Column:
            lengths = F.transform(pairs, lambda p: F.char_length(p["gap"]) + F.char_length(p["value"]))
            return let(_before_each(lengths, lambda x, y: x + y), lambda at: F.transform(pairs, lambda p, i: one(p, F.get(at, i))))

        return let(pairs, placed)

    nothing = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda f: F.when(F.size(f) == 0, nothing).otherwise(place(f)))


def _base(text: Column) -> dict[str, Column]:
    """The spans that precise rules find, by kind."""
    digits = lambda m: F.regexp_replace(m["value"], "[^0-9]", "")
    few = lambda m, low, high: F.char_length(digits(m)).between(low, high)
    email = F.when(F.contains(text, F.lit("@")), text).otherwise("")
    phone = F.when(F.contains(text, F.lit("+")), text).otherwise("")
    return {
        "email": _matches(email, EMAIL),
        "ip": F.filter(_matches(text, IP), lambda m: F.regexp_like(m["value"], F.lit(rf"^{BYTE}(\.{BYTE}){{3}}$"))),
        "card": F.filter(_matches(text, CARD), lambda m: few(m, 13, 19) & F.call_function("luhn_check", digits(m))),
        "phone": F.filter(_matches(phone, PHONE), lambda m: few(m, 9, 15)),
    }


def _features(kind: Column, m: Column) -> list[Column]:
    count = lambda pattern: F.char_length(F.regexp_replace(m["value"], pattern, ""))
    before = lambda pattern: F.regexp_like(m["before"], F.lit(pattern)).cast("double")
    return [
        (kind == "number").cast("double"), F.char_length(m["value"]).cast("double"), count("[^0-9]").cast("double"), count("[^A-Z]").cast("double"),
        count("[^a-z]").cast("double"), count("[A-Za-z0-9]").cast("double"), m["value"].startswith("+").cast("double"),
        before(r"[=:]\s*[\"']?$"), before(r"[\"']$"),
        F.call_function("luhn_check", F.regexp_replace(m["value"], "[^0-9]", "")).cast("double"),
    ]


def _in_blocks(spans: Column) -> Column:
    """Spans in order of start, in blocks with the range that each covers."""

    def cut(ordered: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(ordered) - 1) / BLOCK).cast("int"))
        block = lambda part: F.struct(F.get(part, F.lit(0))["start"].alias("start"), F.array_max(part["end"]).alias("end"), part.alias("spans"))
        return F.when(F.size(ordered) > 0, F.transform(numbers, lambda b: let(F.slice(ordered, b * BLOCK + 1, F.lit(BLOCK)), block)))

    return let(F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))), cut)


def _any_span(blocks: Column, m: Column, holds: Callable[[Column, Column], Column]) -> Column:
    """Whether ``holds`` for a span that overlaps ``m``; only blocks around ``m`` are searched."""
    near = lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])
    return F.coalesce(F.exists(blocks, lambda b: near(b) & F.exists(b["spans"], lambda s: near(s) & holds(s, m))), F.lit(False))


def _overlaps(blocks: Column, m: Column) -> Column:
    return _any_span(blocks, m, lambda s, m: F.lit(True))


def _covered(blocks: Column, m: Column) -> Column:
    return _any_span(blocks, m, lambda s, m: (s["start"] <= m["start"]) & (m["end"] <= s["end"]))


def _cards_in_a_row(digits: Column) -> Column:
    """Whether these are several card numbers of 16 digits, which are too long together for the card rule."""
    cards = F.regexp_extract_all(digits, F.lit("[0-9]{16}"), F.lit(0))
    return (F.size(cards) > 1) & (F.char_length(digits) == 16 * F.size(cards)) & F.forall(cards, lambda c: F.call_function("luhn_check", c))


def _known(kind: str, m: Column) -> Column:
    """Whether a proposal is personal data for certain, whatever else the corpus holds."""
    if kind == "number":
        cued = F.regexp_like(m["before"], F.lit(NUMBER_CUE)) & ~F.regexp_like(m["value"], F.lit(DATE))
        return cued | _cards_in_a_row(F.regexp_replace(m["value"], "[^0-9]", ""))
    return F.regexp_like(m["value"], F.lit(KNOWN_SECRET)) | F.regexp_like(m["before"], F.lit(KNOWN_CUE))


def _tree(node, features: list[Column]) -> Column:
    """The conditions of a fitted tree."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    left = features[node.split().featureIndex()] <= float(node.split().threshold())
    return F.when(left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class Scorer:
    """Boosted trees over a candidate's features, and the least score to redact per kind of proposal."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, features: list[Column]) -> Column:
        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            total = total + _tree(tree, features) * weight
        return total


def fit_scorer(docs: DataFrame, text: str = "text") -> Scorer | None:
    """Learn from the candidates of all texts that no precise rule covers; None if too few or all of them are known.

    A candidate counts as personal data if its format or the word before it tells.  Half of
    the candidates are for training, which takes up to ``SAMPLE_CANDIDATES`` of each kind and
    label, so rare ones are learnt from in a corpus of any size.  All of the other half set each
    threshold, above which at least ``LEAST_PRECISION`` of the candidates of every score are known.
    """
    texts = docs.select(whole_text(text).alias("text")).where(F.regexp_like("text", F.lit("[0-9]")))
    base = F.concat(*_base(F.col("text")).values())
    told = lambda kind: lambda m: F.struct(F.lit(kind).alias("kind"), m.alias("m"), _known(kind, m).alias("known"))
    proposed = F.concat(*[F.transform(_matches(F.col("text"), pattern), told(kind)) for kind, pattern in PROPOSALS.items()])
    apart = let(_in_blocks(base), lambda blocks: F.filter(proposed, lambda p: ~_overlaps(blocks, p["m"])))
    found = texts.select(F.explode(apart).alias("p")).select("p.*")
    rows = cut_lineage(found.select(
        "kind", F.col("known").cast("double").alias("label"),
        F.pmod(F.xxhash64("m.value"), F.lit(2)).alias("half"), F.xxhash64("m.value", "m.before").alias("candidate"),
        *[f.alias(n) for f, n in zip(_features(F.col("kind"), F.col("m")), FEATURES, strict=True)],
    ).distinct())
    groups = rows.where("half = 0").groupBy("kind", "label").count().collect()
    if any(sum(r["count"] for r in groups if r["label"] == label) < LEAST_CONFIRMED for label in (0.0, 1.0)):
        return None
    samples = [
        bounded_sample(rows.where((F.col("half") == 0) & (F.col("kind") == r["kind"]) & (F.col("label") == r["label"])), F.col("candidate"), SAMPLE_CANDIDATES)
        for r in sorted(groups)
    ]
    sample = cut_lineage(functools.reduce(DataFrame.unionByName, samples).coalesce(1))
    train = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, checkpointInterval=-1).fit(train.select("features", "label"))
    trees = [t._java_obj.rootNode() for t in model.trees]
    scorer = Scorer(trees, list(model.treeWeights), {})
    scored = rows.where("half = 1").select("kind", "label", scorer.score([F.col(n) for n in FEATURES]).alias("score"))
    levels = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    for kind in PROPOSALS:
        right = 0
        for r in sorted((r for r in levels if r["kind"] == kind), key=lambda r: -r["score"]):
            right += r["right"]
            if r["right"] < LEAST_PRECISION * r["n"]:
                break
            if right >= LEAST_CONFIRMED:
                scorer.thresholds[kind] = r["score"]
    return scorer


def find_personal_data(df: DataFrame, scorer: Scorer | None, text: str = "text") -> DataFrame:
    """``df`` with ``private``: an array of spans with ``kind``, ``start`` and ``end`` (characters, end exclusive).

    The spans of the precise rules come first, by kind and start.  Proposals that are known to be
    personal data follow (kinds ``number`` and ``secret``) unless a span covers them whole, and with
    them those that the scorer adds, which overlap no span before them.  A null text
    counts as empty and has none.  Other columns pass through; one named ``private`` is replaced.
    """
    whole = whole_text(text)
    base = _base(whole)
    span = lambda kind: lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    found = df.withColumn("private", F.concat(*[F.transform(base[k], span(k)) for k in KINDS]))
    thresholds = scorer.thresholds if scorer else {}

    def is_private(kind: str, blocks: Column) -> Callable[[Column], Column]:
        known = lambda m: _known(kind, m) & ~_covered(blocks, m)
        scored = lambda m: ~_overlaps(blocks, m) & (scorer.score(_features(F.lit(kind), m)) >= thresholds[kind])
        return (lambda m: known(m) | scored(m)) if kind in thresholds else known

    for kind, pattern in PROPOSALS.items():
        good = let(_in_blocks(F.col("private")), lambda blocks: F.filter(_matches(whole, pattern), is_private(kind, blocks)))
        found = found.withColumn("private", F.concat("private", F.transform(good, span(kind))))
    return found


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def gaps(ordered: Column) -> Column:
        """The spans that begin after all before them have ended, with that end."""
        told = lambda ends: F.transform(ordered, lambda s, i: F.struct(F.get(ends, i).alias("at"), s["start"].alias("start"), s["kind"].alias("kind")))
        return F.filter(let(_before_each(ordered["end"], F.greatest), told), lambda s: s["at"] <= s["start"])

    def block(part: Column) -> Column:
        """A stretch of the text up to the last of some spans; taken out first, as finding a character means counting from the start."""
        first = F.get(part, F.lit(0))["at"]
        stretch = F.substring(text, first + 1, F.element_at(part, -1)["start"] - first)
        one = lambda here: lambda s: F.concat(F.substring(here, s["at"] - first + 1, s["start"] - s["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return let(stretch, lambda here: F.array_join(F.transform(part, one(here)), ""))

    def cut(found: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int"))
        return F.array_join(F.transform(numbers, lambda b: let(F.slice(found, b * BLOCK + 1, F.lit(BLOCK)), block)), "")

    rest = F.substring(text, F.array_max(spans["end"]) + 1, F.char_length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(let(let(ordered, gaps), cut), rest))


def redact_documents(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with personal data redacted; ``n_chars`` follows the text where there is such a column.  Null texts stay null."""
    found = find_personal_data(docs, fit_scorer(docs, text), text)
    clean = found.withColumn(text, F.when(named(text).isNotNull(), redact(named(text), F.col("private"))))
    if n_chars in docs.columns:
        clean = clean.withColumn(n_chars, F.char_length(named(text)).cast(docs.schema[n_chars].dataType))
    return clean.select(*[named(c) for c in docs.columns])


def list_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every whole document: counts by kind and a list of all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_scorer(docs))
    told = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    base = F.filter("private", lambda s: s["kind"].isin(*KINDS))
    count = lambda kind: F.size(F.filter("private", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(told(base).cast("binary"), 256).alias("base_sha256"), told(F.col("private")).alias("spans")
    )
