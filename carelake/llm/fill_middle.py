"""Fill-in-the-middle training texts: a middle part moves behind what surrounds it.

Texts are cut between lines or characters. Eight bytes of UTF-8 are handled as one 64-bit
word: arithmetic marks the last byte of every unit in the byte's highest bit, a bit count
of each word gives the units in it, a search of the running counts finds the word with
the wanted unit, and the unit's end is then looked up inside that word.
"""

from __future__ import annotations

import hashlib
import re
import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
UNITS = ("line", "character")
EACH = np.uint64(0x0101010101010101)
LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
HIGH = np.uint64(0x8080808080808080)
PARTS = "n_units long, form string, prefix_chars long, middle_chars long, text binary"


class Units:
    """The units of a UTF-8 text by number: how many there are, and where each ends."""

    def __init__(self, data: bytes, unit: str = "line") -> None:
        self.size = len(data)
        words = np.frombuffer(data + bytes(8 - len(data) % 8), "<u8")  # a zero byte at least follows the text
        self.inner = words & ~(words << np.uint64(1)) & HIGH  # bytes 10xxxxxx go on with a character
        if unit == "line":
            differ = words ^ EACH * np.uint64(ord("\n"))
            self.ends = ~((differ & LOW) + LOW | differ) & HIGH
        else:  # a character ends before the next one starts
            starts = ~self.inner & HIGH
            self.ends = starts >> np.uint64(8) | np.r_[starts[1:], np.uint64(0)] << np.uint64(56)
        self.upto = np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)
        closed = self._marked(self.ends, self.size)
        self.count = closed + (self.size > 0 and self._marked(self.ends, self.size - 1) == closed)

    @staticmethod
    def _marked(marks: np.ndarray, size: int) -> int:
        """Marks among the first `size` bytes."""
        word, rest = divmod(size, 8)
        return int(np.bitwise_count(marks[:word]).sum()) + (int(marks[word]) & (1 << 8 * rest) - 1).bit_count()

    def end(self, number: int) -> int:
        """Bytes of the first `number` units."""
        if number in (0, self.count):
            return self.size if number else 0
        word = int(np.searchsorted(self.upto, number))
        marks = int(self.ends[word])
        for _ in range(number - int(self.upto[word]) + marks.bit_count() - 1):
            marks &= marks - 1  # drops the lowest mark
        return 8 * word + (marks & -marks).bit_length() // 8

    def characters(self, size: int) -> int:
        """Characters in the first `size` bytes, which end with a whole one."""
        return size - self._marked(self.inner, size)


def rearrange(data: bytes, key: str, unit: str, fim_percent: int, spm_percent: int, marks: tuple[bytes, ...]) -> tuple:
    """(units, form, characters of the prefix and of the middle, new text); `key` decides the cuts and the form."""
    one, other, rate, order = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    units = Units(data, unit)
    if not data or any(m in data for m in marks) or rate % 100 >= fim_percent:
        return units.count, "plain", None, None, data
    low, high = sorted(units.end(x % (units.count + 1)) for x in (one, other))
    prefix, middle, suffix = data[:low], data[low:high], data[high:]
    before, behind, between = marks
    first = units.characters(low)
    counts = first, units.characters(high) - first
    if order % 100 < spm_percent:
        return units.count, "spm", *counts, b"".join((behind, suffix, before, prefix, between, middle))
    return units.count, "psm", *counts, b"".join((before, prefix, behind, suffix, between, middle))


def fill_in_middle(
    docs: DataFrame, unit: str = "line", fim_percent: int = 100, spm_percent: int = 50, seed: int = 7, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """(doc_id, n_units, form, prefix_chars, middle_chars, text) for every row of `docs`.

    `fim_percent` of the texts are rearranged, the others stay `plain`; of the rearranged,
    `spm_percent` have the suffix before the prefix (`spm`), the others behind it (`psm`).
    Cuts fall on unit ends, each as likely as the next, chosen by `seed` and doc_id alone:
    reruns agree, and rows that repeat an id are cut by the same numbers. Empty and null
    texts, and those that hold a mark, stay plain; null becomes empty. A null doc_id
    counts as an empty one. Columns other than doc_id and text are left out.
    """
    if unit not in UNITS:
        raise ValueError(f"unit is one of {', '.join(UNITS)}")
    coded = tuple(m.encode() for m in marks)

    @F.pandas_udf(PARTS)
    def made(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [rearrange(bytes(t), k, unit, fim_percent, spm_percent, coded) for k, t in zip(keys, texts, strict=True)]
        parts = pd.DataFrame(rows, columns=["n_units", "form", "prefix_chars", "middle_chars", "text"])
        return parts.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", made(key, data).alias("made")).select(
        "doc_id", "made.n_units", "made.form", "made.prefix_chars", "made.middle_chars", F.col("made.text").cast("string").alias("text")
    )


def restore(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before it was rearranged into `form`."""
    parts = F.split(text, "|".join(map(re.escape, marks)))
    order = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", text).otherwise(order)
