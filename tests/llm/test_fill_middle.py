"""Fill-in-the-middle texts against a version by regular expressions, on small made-up rows."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from carelake.llm.fill_middle import Units, fill_in_middle, restore

PATTERN = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}
TEXTS = [
    "one\ntwo\nthree", "\n\n\n", "\n", "x", "no end\n", "", None, "holds <S> itself\nb\n", "é\n漢字\n😀\n\nß", "line of text\n" * 3000, "a" * 70_000, "\0\n\0", "1234567\n", "12345678",
    "\x80߿￿\n" * 9,
]


def expected(doc_id, text, unit, fim=100, spm=50, seed=7):
    text = text or ""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(PATTERN[unit], text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= fim:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    made = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h[3] % 100 < spm else "psm", len(prefix), len(middle), made


@pytest.mark.parametrize("text", [t for t in TEXTS if t and len(t) < 100])
@pytest.mark.parametrize("unit", ["line", "character"])
def test_unit_ends(text, unit):
    found, units = Units(text.encode(), unit), re.findall(PATTERN[unit], text)
    assert found.count == len(units)
    for n in range(len(units) + 1):
        part = "".join(units[:n])
        assert found.end(n) == len(part.encode()) and found.characters(found.end(n)) == len(part)


@pytest.mark.parametrize(("unit", "fim", "spm"), [("line", 100, 50), ("character", 100, 50), ("line", 60, 10)])
def test_texts_are_rearranged_and_restored(spark, unit, fim, spm):
    # Ids repeat, are missing, and other columns have the names of the result's.
    rows = [(None if i == 40 else i % 50, TEXTS[i % len(TEXTS)], "own") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = fill_in_middle(docs, unit, fim, spm).withColumn("back", restore(F.col("text"), F.col("form"))).collect()
    got = sorted(((r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.text) for r in made), key=repr)
    assert got == sorted(((i, *expected(i, t, unit, fim, spm)) for i, t, _ in rows), key=repr)
    assert sorted(r.back for r in made) == sorted(t or "" for _, t, _ in rows)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
