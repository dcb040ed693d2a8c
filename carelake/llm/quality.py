"""Quality rules for documents: text measures held against a table of limits.

All measures and limits become plain columns of one projection, so a table of any
size is judged in a single pass without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import once, total, words

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are or from at "
    "le la les de des du et un une est que qui dans pour par sur pas "
    "der die das und den von zu mit sich ist ein eine nicht auf im "
    "el los las y del se por con una para su al lo como"
).split()


class Rule(NamedTuple):
    """Documents of at least `min_words` words fail when `measure` is outside [low, high]."""

    name: str
    measure: str
    low: float
    high: float
    min_words: int = 1


RULES = (
    Rule("too_short", "n_words", 10, float("inf"), 0),
    Rule("repeated_phrases", "repeat_share", 0, 0.2),
    Rule("word_length", "mean_word_length", 2, 15),
    Rule("symbols", "symbol_ratio", 0, 0.1),
    Rule("exclamations", "exclamation_ratio", 0, 0.25),
    Rule("few_stop_words", "stop_word_share", 0.01, 1, 100),
    Rule("repeated_lines", "repeated_line_share", 0, 0.3),
    Rule("bullet_lines", "bullet_line_share", 0, 0.9, 50),
    Rule("cut_lines", "ellipsis_line_share", 0, 0.3, 50),
)


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """Number of words that lie in a run of `width` words found at least twice.

    Runs are compared by 64-bit hashes, sorted within the text.
    """
    def run_hashes(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(width)]))

    def repeated_starts(runs: Column) -> Column:
        found = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("start"))))

        def twice(s: Column) -> Column:
            return F.filter(s, lambda x, i: F.get(s, i - 1)["run"].eqNullSafe(x["run"]) | F.get(s, i + 1)["run"].eqNullSafe(x["run"]))

        return F.sort_array(F.transform(once(found, twice), lambda x: x["start"]))

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - x, F.lit(width)))))

    def count(runs: Column) -> Column:
        unique = F.size(F.array_distinct(runs)) == F.size(runs)
        return F.when(unique, F.lit(0).cast("long")).otherwise(once(repeated_starts(runs), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < width, F.lit(0).cast("long")).otherwise(once(hashes, lambda h: once(run_hashes(h), count)))


def _count(text: Column, others: str) -> Column:
    """Characters of `text` that are left when runs of `others` go."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measures(text: Column, words: Column, lines: Column) -> Column:
    """Counts of one text, given its words and its lines that have a word."""
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count(text, r"[^#*$%&|<>]+").alias("n_symbols"),
        _count(text, "[^!]+").alias("n_exclamations"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(F.filter(lines, lambda x: x.rlike(r"^\s*(?:[-*•]|\d+[.)])\s"))).cast("long").alias("n_bullet_lines"),
        F.size(F.filter(lines, lambda x: x.rlike(r"(?:\.\.\.|…)\s*$"))).cast("long").alias("n_ellipsis_lines"),
    )


def ratios(c: Column) -> list[Column]:
    """Shares and means from the counts of a text; 0 for a text without words."""
    return [
        _share(c["n_repeat_words"], c["n_words"]).alias("repeat_share"),
        _share(c["word_chars"], c["n_words"]).alias("mean_word_length"),
        _share(c["n_symbols"], c["n_words"]).alias("symbol_ratio"),
        _share(c["n_exclamations"], c["n_words"]).alias("exclamation_ratio"),
        _share(c["n_stop_words"], c["n_words"]).alias("stop_word_share"),
        _share(c["n_dup_lines"], c["n_lines"]).alias("repeated_line_share"),
        _share(c["n_bullet_lines"], c["n_lines"]).alias("bullet_line_share"),
        _share(c["n_ellipsis_lines"], c["n_lines"]).alias("ellipsis_line_share"),
    ]


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """(document, quality, failed_rules) for each row of `docs`.

    `document` holds the row's own columns, `quality` its measures, `failed_rules` the
    names of the rules that it breaks, in table order. Null and empty texts have no words,
    so they fail the length rule. Repeated rows are judged alike.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), content.alias("text"))
        .select("document", "text", words(F.col("text")).alias("words"), lines.alias("lines"))
        .select("document", measures(F.col("text"), F.col("words"), F.col("lines")).alias("counts"))
        .select("document", F.struct("counts.*", *ratios(F.col("counts"))).alias("quality"))
    )
    q = F.col("quality")
    failed = [F.when((q["n_words"] >= r.min_words) & ~q[r.measure].between(r.low, r.high), F.lit(r.name)) for r in rules]
    return counted.withColumn("failed_rules", F.array_compact(F.array(*failed)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that break no rule, with their own columns."""
    good = F.when(F.size("failed_rules") == 0, F.array("document")).otherwise(F.array())
    # A filter would move below the projection and measure each text again for every rule.
    return judge(docs, rules).select(F.explode(good).alias("document")).select("document.*")
