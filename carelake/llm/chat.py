"""Formatting of conversations into training windows of a limited size.

Running totals of tokens cut a conversation into spans of whole turns. A window holds the
conversation's system turn, some turns before the span, and the span itself. Only the
assistant turns of the span count for the loss, so each is learnt once, in context.

Template: <|turn|>role<|text|>text<|end|>. In roles and texts a backslash, and a bar after
"<", get a backslash before them, so no text can pass for a mark, and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.prefix import with_total_before
from carelake.llm.storage import stored
from carelake.llm.text import once, running_sums, words

BUDGET = 512
HISTORY = 128
# Turns of a conversation that one task numbers.
PART_TURNS = 1024
END = "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _turns(conversations: DataFrame) -> DataFrame:
    """Numbered turns with their size and the sum of sizes before them.

    A system turn at the start is noted as `system` and has size 0, as it isn't part of a
    span; all turns after it know what it takes of their windows (`lead_tokens`).
    """
    # A null id matches nothing in a join; a struct that holds it does.
    clean = conversations.select(
        F.struct(F.col("conv_id").alias("id")).alias("conv_id"), F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sized = clean.withColumn("part", F.floor(F.col("turn") / PART_TURNS)).withColumn("one", F.lit(1)).withColumn("tokens", F.size(words(F.col("text"))) + 1)
    order = [F.col("turn"), F.col("role"), F.col("text")]
    numbered = with_total_before(sized, "conv_id", "part", order, "one", "number")
    lead = (F.col("number") == 0) & (F.col("role") == "system")
    numbered = numbered.withColumn("system", lead).withColumn("led", F.when(lead, F.col("tokens")).otherwise(0)).withColumn("tokens", F.when(lead, 0).otherwise(F.col("tokens")))
    placed = with_total_before(numbered, "conv_id", "part", [F.col("number")], "tokens", "begin")
    return with_total_before(placed, "conv_id", "part", [F.col("number")], "led", "lead_tokens")


def windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row a window: conv_id, window (its place), text, n_repeated and loss.

    The first `n_repeated` turns of a window are context: the system turn, and turns before
    the span of at most `history` tokens. `loss` holds the (start, end) of each text to
    learn, in code points of `text`, end exclusive. Tokens are words, plus one for each
    turn. A window has at most `budget` of them, unless one turn is longer than what the
    system turn and `history` leave: it is a span of its own.

    Turns go by `turn`, equal ones by role and text, null turns first. Null roles and texts
    are empty. Turns without a conv_id are one conversation. Repeated rows are turns of their own. An empty table gives no windows.
    """
    turns = _turns(conversations)
    room = F.greatest(budget - history - F.col("lead_tokens"), F.lit(1))
    end = F.col("begin") + F.greatest(F.col("tokens"), F.lit(1)) - 1
    cell = F.floor(F.col("begin") / F.col("room"))
    across = (F.floor(end / F.col("room")) > cell) & (F.col("begin") % F.col("room") > 0)  # such a turn stands alone
    turns = stored(turns.withColumn("room", room).withColumn("window", 2 * cell + across.cast("long")))
    spans = turns.groupBy("conv_id", "window").agg(F.min("begin").alias("first"), F.max("room").alias("room"))
    content = ["number", "role", "text"]

    others = turns.where("not system").withColumn("cell", F.explode(F.sequence(F.floor(F.col("begin") / F.col("room")), F.floor((F.col("begin") + history) / F.col("room")))))
    starts = spans.select("conv_id", "first", F.floor(F.col("first") / F.col("room")).alias("cell"), F.col("window").alias("later"))
    past = others.join(starts, ["conv_id", "cell"]).where((F.col("later") > F.col("window")) & (F.col("first") - F.col("begin") <= history))
    system = turns.where("system").drop("window").join(spans.where("window > 0"), "conv_id")
    parts = (
        turns.select("conv_id", "window", *content, F.lit(True).alias("new"))
        .unionByName(past.select("conv_id", F.col("later").alias("window"), *content, F.lit(False).alias("new")))
        .unionByName(system.select("conv_id", "window", *content, F.lit(False).alias("new")))
    )
    held = parts.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(F.struct(*content, "new"))).alias("turns"))
    return held.select("conv_id", "window", once(F.transform("turns", _format), _window).alias("w")).select(F.col("conv_id.id").alias("conv_id"), "window", "w.*")


def _format(turn: Column) -> Column:
    learnt = turn["new"] & (turn["role"] == "assistant")
    head = F.concat(F.lit("<|turn|>"), escape(turn["role"]), F.lit("<|text|>"))
    return F.struct(head.alias("head"), escape(turn["text"]).alias("body"), learnt.alias("learnt"), turn["new"].alias("new"))


def _window(turns: Column) -> Column:
    parts = F.transform(turns, lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    ends = running_sums(F.transform(parts, lambda x: F.length(x)))
    spans = F.zip_with(turns, ends, lambda t, end: F.when(
        t["learnt"], F.struct((end - len(END) - F.length(t["body"])).alias("start"), (end - len(END)).alias("end"))
    ))
    return F.struct(
        F.array_join(parts, "").alias("text"), F.size(F.filter(turns, lambda t: ~t["new"])).alias("n_repeated"), F.array_compact(spans).alias("loss")
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted window: an array of (role, text) as they were."""
    marked = F.split(text, r"<\|end\|>")
    parts = F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda x: F.split(F.substr(x, F.lit(len("<|turn|>") + 1)), r"<\|text\|>"))
    return F.transform(parts, lambda x: F.struct(unescape(x[0]).alias("role"), unescape(x[1]).alias("text")))


def read_loss(text: Column, loss: Column) -> Column:
    """The texts under the loss mask of a formatted window, as they were."""
    return F.transform(loss, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
