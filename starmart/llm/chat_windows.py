"""Chat training windows of a bounded number of tokens.

A conversation is cut into windows that start and end with whole turns.
Running totals of the turns' tokens decide the cuts, so the windows of a
conversation of any length can be found in parallel.  Each window opens with the
conversation's system turn and repeats the last turns before it; repeated
turns are context only: the loss covers each assistant turn exactly once.

Turns are marked as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Control strings inside texts are escaped, and can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import named

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# What follows < or [ in the control strings of common chat templates.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|/?SYS>>|unk>|pad>)"
BUDGET = 4096
# Turns summed together before the running total over a conversation.
TURN_BLOCK = 256


def escape_controls(text: Column) -> Column:
    """The text with one more backslash after the first character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + CONTROL_TAIL, r"$1\\$2")


def unescape_controls(text: Column) -> Column:
    """The inverse of ``escape_controls``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + CONTROL_TAIL, r"$1$2")


def estimated_tokens(text: Column) -> Column:
    """Four bytes a token, and four tokens for the turn's marks."""
    return F.ceil(F.octet_length(text) / 4).cast("long") + 4


def _running_tokens(turns: DataFrame) -> DataFrame:
    """``turns`` with ``start``, the tokens before each turn, and ``total``, those of its conversation."""
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 60))))
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("tokens"))
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("conv_id").alias("of"), F.col("block").alias("at"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"),
        F.sum("tokens").over(conversation).alias("total"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    inside = F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("tokens")
    joined = turns.withColumn("inside", inside).join(
        blocks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    )
    return joined.withColumn("start", F.col("before") + F.col("inside"))


def format_windows(
    conversations: DataFrame,
    budget: int = BUDGET,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Training windows of all conversations (one input row per turn).

    Returns ``conv_id``, ``window`` (ascending, with gaps), ``text``,
    ``repeated_turns`` (leading turns that earlier windows have too) and
    ``loss_spans`` (start and end, in characters of ``text``, of the
    assistant texts to learn).  Half of ``budget`` is for new turns and a
    quarter for repeated ones; the rest takes the system turn and the last
    turn's overhang, so a window exceeds the budget only if these two are longer than
    that.  No turn is cut or left out.  ``tokens`` may give exact token
    counts per row (at least 1).

    Null roles and texts count as empty.  Turns with equal numbers follow
    each other by role and text, those without a number come first, and
    rows without a ``conv_id`` form one conversation.  Other columns are ignored; an empty
    table gives no windows.
    """
    fresh, history = budget // 2, budget // 4
    body = F.coalesce(named(text), F.lit(""))
    turns = _running_tokens(conversations.select(
        named(conv_id).alias("conv_id"), named(turn).alias("turn"),
        F.coalesce(named(role), F.lit("")).alias("role"), body.alias("text"),
        (estimated_tokens(body) if tokens is None else tokens).cast("long").alias("tokens"),
    ))
    window = F.expr(f"start div {fresh}")
    copy = lambda at, repeated: F.struct(at.cast("long").alias("window"), repeated.alias("repeated"))
    own = copy(window, F.lit(False))
    system = (F.col("start") == 0) & (F.col("role") == "system")
    copies = (
        F.when(system, F.transform(F.sequence(F.lit(0).cast("long"), F.expr(f"total div {fresh}")), lambda w: copy(w, w > 0)))
        .when((window + 1) * fresh - F.col("start") <= history, F.array(own, copy(window + 1, F.lit(True))))
        .otherwise(F.array(own))
    )
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    placed = turns.select("conv_id", "start", "role", "text", F.explode(copies).alias("copy")).select(
        "conv_id", "copy.window",
        F.struct(
            "start", "copy.repeated", head.alias("head"), escape_controls(F.col("text")).alias("body"),
            ((F.col("role") == "assistant") & ~F.col("copy.repeated")).alias("learn"),
        ).alias("turn"),
    )
    windows = placed.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    windows = windows.where(F.exists("turns", lambda t: ~t["repeated"]))
    shape = "struct<at:bigint,spans:array<struct<start:bigint,end:bigint>>>"

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.char_length(t["head"])
        end = begin + F.char_length(t["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(t["learn"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans")).cast(shape)

    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(shape), add)
    return windows.select(
        "conv_id", "window",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END)))).alias("text"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated_turns"),
        spans["spans"].alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role and text) of a formatted window."""
    marked = F.split(text, r"<\|im_start\|>")
    parts = F.slice(marked, F.lit(2), F.size(marked))

    def parse(part: Column) -> Column:
        line = F.locate("\n", part)
        body = F.substring(part, line + 1, F.char_length(part) - line - len(TURN_END))
        return F.struct(
            F.url_decode(F.substring(part, F.lit(1), line - 1)).alias("role"), unescape_controls(body).alias("text")
        )

    return F.transform(parts, parse)


def learned_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask of a window, as it was before formatting."""
    pieces = F.transform(spans, lambda s: unescape_controls(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.concat_ws("", pieces)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of its learned text, read back from the windows."""
    turns = read_turns(F.col("text"))
    new = F.slice(turns, F.col("repeated_turns") + 1, F.greatest(F.lit(0), F.size(turns) - F.col("repeated_turns")))
    lines = F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = windows.select("conv_id", F.struct(
        "window", F.size(lines).alias("n"), F.concat_ws("", lines).alias("turns"),
        learned_text(F.col("text"), F.col("loss_spans")).alias("learned"), F.char_length("text").alias("chars"),
    ).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    total = lambda field: F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p[field])
    joined = lambda field: F.concat_ws("", F.transform("parts", lambda p: p[field]))
    return whole.select(
        "conv_id", total("n").alias("n_turns"), F.sha2(joined("turns").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(joined("learned")).cast("long").alias("loss_chars"),
        F.sha2(joined("learned").cast("binary"), 256).alias("loss_sha256"), total("chars").alias("formatted_chars"),
    )
