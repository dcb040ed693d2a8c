"""Column helpers for text: words, letter case, single evaluation, running sums."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
# Array elements that one step of a running sum handles together.
SUM_CHUNK = 256
BLOCK_CHARS = 256


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with `value` evaluated once however often `body` uses it.

    Inside higher-order functions Spark evaluates a repeated expression for each
    element; a lambda variable holds the finished value instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it was.

    lower() does the same, and much faster, where all characters are ASCII.
    """
    exact = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(exact)


def total(numbers: Column) -> Column:
    """Sum of an array of integers, 0 when it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def _folded(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("last"), F.array().cast("array<long>").alias("all"))

    def step(a: Column, x: Column) -> Column:
        value = combine(a["last"], x)
        return F.struct(value.alias("last"), F.array_append(a["all"], value).alias("all"))

    return F.aggregate(numbers, start, step, lambda a: a["all"])


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Results of combining each number with all before it; 0 must change nothing.

    They are built in chunks, so that a text with very many matches doesn't copy an ever
    longer array for each of them.
    """
    def chunks(a: Column) -> Column:
        last = F.floor((F.size(a) - 1) / SUM_CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: _folded(F.slice(a, k * SUM_CHUNK + 1, SUM_CHUNK), combine))

    def joined(parts: Column) -> Column:
        ends = _folded(F.transform(parts, lambda p: F.element_at(p, -1)), combine)
        return once(ends, lambda e: F.flatten(F.transform(
            parts, lambda p, k: F.transform(p, lambda x: combine(F.when(k > 0, F.get(e, k - 1)).otherwise(F.lit(0).cast("long")), x))
        )))

    none = F.array().cast("array<long>")
    return once(numbers, lambda a: F.when(F.size(a) > 0, once(chunks(a), joined)).otherwise(none))


def running_sums(numbers: Column) -> Column:
    """Inclusive running sums of an array of integers."""
    return _running(numbers, lambda a, x: a + x)


def running_max(numbers: Column) -> Column:
    """The greatest of each number and those before it; they aren't negative."""
    return _running(numbers, lambda a, x: F.greatest(a, x.cast("long")))


def blocks(text: Column) -> Column:
    """A text in blocks of BLOCK_CHARS characters, for part_of()."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))


def part_of(blocks: Column, start: Column, end: Column) -> Column:
    """Characters `start` to `end` (exclusive) of a text in blocks, found without a walk from its beginning."""
    first = F.floor(start / BLOCK_CHARS).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, (F.floor(end / BLOCK_CHARS) + 1).cast("int") - first), "")
    return F.substr(near, (start - first * BLOCK_CHARS + 1).cast("int"), (end - start).cast("int"))
