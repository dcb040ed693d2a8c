"""Benchmark decontamination by winnowed word fingerprints.

A benchmark item leaks where `WINDOW` consecutive words of it stand in a document (an
item of fewer words leaks as a whole). Hashing every run of `GRAM` words and keeping
the smallest hash of each few neighbouring runs leaves under a third of the hashes,
yet every shared window keeps at least one on both sides. Fingerprints that join name
the places to look at; there whole windows are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.llm.text import lower_ascii, once

WINDOW = 10
GRAM = 5
# What separates words of letters, digits and non-ASCII characters in lower-cased text.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def match_words(text: Column) -> Column:
    """Lower-cased words (A-Z only) of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _runs(values: Column, width: int, make) -> Column:
    """make(start) for each run of `width` values; none if there are fewer."""
    return F.when(F.size(values) >= width, F.transform(F.sequence(F.lit(0), F.size(values) - width), make)).otherwise(F.array())


def _grams(words: Column, width: int) -> Column:
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return once(hashes, lambda h: _runs(h, width, lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(width)])))


def _winnowed(words: Column, length: int) -> Column:
    """Fingerprints such that each run of `length` words has one that depends on it alone."""
    gram = min(GRAM, length)
    each = length - gram + 1
    return once(_grams(words, gram), lambda g: F.array_distinct(_runs(g, each, lambda i: F.array_min(F.slice(g, i + 1, each)))))


def _labelled(prints: Column, length: int) -> Column:
    return F.transform(prints, lambda x: F.struct(F.lit(length).alias("length"), x.alias("print")))


def _windows(words: Column, length: int) -> Column:
    return once(words, lambda w: _runs(w, length, lambda i: F.array_join(F.slice(w, i + 1, length), " ")))


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item_id, length, words, window): every window of every item, once each."""
    found = items.select(F.col(item_id).alias("item_id"), match_words(F.col(text)).alias("words")).where(F.size("words") > 0)
    found = found.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    by_length = reduce(
        lambda c, n: c.when(F.col("length") == n, _windows(F.col("words"), n)), range(2, WINDOW + 1), F.when(F.col("length") == 1, F.col("words"))
    )
    return found.select("item_id", "length", F.explode(by_length).alias("window")).distinct()


def leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: `doc_id`, `n_words`, `n_hit` (words inside a leaked window),
    `item_ids` (sorted as strings) and `contaminated`.

    Null and empty texts have no words and no hits; items without words never leak.
    Repeated items count once, items without an id count among the hits only. Document
    ids are unique. An empty table of items leaves every document clean.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    wanted = item_windows(items)
    lengths = [r[0] for r in wanted.select("length").distinct().collect()]  # WINDOW numbers at most

    split = docs.select("doc_id", match_words(F.col("text")).alias("words"))
    prints = F.concat(F.array().cast("array<struct<length:int,print:bigint>>"), *[_labelled(_winnowed(F.col("words"), n), n) for n in lengths])
    of_items = reduce(DataFrame.unionByName, [
        wanted.where(F.col("length") == n).select("length", F.explode(_winnowed(F.split("window", " "), n)).alias("print")) for n in lengths
    ], wanted.select("length", F.lit(0).cast("long").alias("print")).where("false"))
    known = of_items.distinct().select("length", "print", F.struct("length", "print").alias("known"))
    # One row a document: the fingerprints that it shares with any item.
    places = stored(
        split.select("doc_id", F.size("words").cast("long").alias("n_words"), F.explode_outer(prints).alias("p"))
        .select("doc_id", "n_words", "p.*")
        .join(known, ["length", "print"], "left")
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("known").alias("known"))
    )

    suspects = docs.join(places.where(F.size("known") > 0).select("doc_id", "known"), "doc_id").select(
        "doc_id", "known", match_words(F.col("text")).alias("words")
    )
    hits = stored(_hits(suspects, wanted, lengths))
    last = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(last), F.lit(0)))
    n_hit = hits.select("doc_id", "start", "end").distinct().select("doc_id", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    found = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return places.drop("known").join(n_hit.join(found, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _hits(suspects: DataFrame, wanted: DataFrame, lengths: list[int]) -> DataFrame:
    """(doc_id, start, end, item_id) of the windows that stand around shared fingerprints."""
    def around(n: int) -> DataFrame:
        gram = min(GRAM, n)
        prints = F.transform(F.filter("known", lambda x: x["length"] == n), lambda x: x["print"])
        last = F.size("words") - n
        near = once(prints, lambda known: F.filter(
            F.transform(_grams(F.col("words"), gram), lambda g, i: F.when(F.array_contains(known, g), i)), lambda i: i.isNotNull()
        ))
        starts = F.array_distinct(F.flatten(F.transform(near, lambda i: F.sequence(F.greatest(i - (n - gram), F.lit(0)), F.least(i, last)))))
        parts = once(starts, lambda s: F.transform(s, lambda i: F.struct(i.alias("start"), F.array_join(F.slice("words", i + 1, n), " ").alias("window"))))
        return (
            suspects.where(F.size(prints) > 0).select("doc_id", F.explode(parts).alias("part"))
            .select("doc_id", "part.*", F.lit(n).alias("length"), (F.col("part.start") + n).alias("end"))
        )

    none = wanted.select(F.lit(None).cast("long").alias("doc_id"), F.lit(0).alias("start"), "window", "length", F.lit(0).alias("end")).where("false")
    return reduce(DataFrame.unionByName, map(around, lengths), none).join(wanted, ["length", "window"]).select("doc_id", "start", "end", "item_id")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item, with their own columns."""
    leaked = leaks(docs, items).where("contaminated").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti")
