"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint sums up the word shingles of a text; similar texts differ in few
bits. If two fingerprints differ in at most three bits, one of their 32-bit halves
differs in at most one. So each fingerprint is entered under both halves, and under each
half with one of its set bits cleared: linked fingerprints then meet under some key,
where complete distances are checked. Equal fingerprints are one entry, however many
documents have them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.graph import components
from carelake.llm.ids import one_row_each
from carelake.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Keys with more fingerprints are divided by quarters of the other half.
KEY_ENTRIES = 10_000
# A byte per bit: eight counters in one 64-bit word, good for 255 additions.
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the `width`-word shingles of a text, as an unsigned integer.

    A-Z are lower-cased. A text of fewer words is one shingle; one without words has
    fingerprint 0. A bit is set if it is set in over half of the shingle hashes.
    """
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [s - 1 for s in starts[width:]] + [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends, strict=False)], np.uint64)
    blocks = np.arange(0, len(hashes), 255)
    lanes = np.stack([np.add.reduceat(hashes >> np.uint64(k) & LANES, blocks) for k in range(8)])
    counts = lanes.view(np.uint8).reshape(8, len(blocks), 8).sum(1, dtype=np.int64)  # by bit of byte, byte
    bits = (counts * 2 > len(hashes)).T
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, print): the fingerprint of every document as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, width) for t in texts), np.uint64, len(texts)).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("print"))


def _ball(value: Column, bits: int, name: int) -> Column:
    """Keys of a segment: its value, and the value with each of its set bits cleared."""
    ones = F.filter(F.sequence(F.lit(0), F.lit(bits - 1)), lambda i: F.getbit(value, i) == 1)
    near = F.transform(ones, lambda i: value - F.call_function("shiftleft", F.lit(1).cast("long"), i))
    return F.transform(F.concat(F.array(value), near), lambda v: v + F.lit(name << bits))


def _half(value: Column, high: int) -> Column:
    return F.shiftrightunsigned(value, 32) if high else value.bitwiseAND(F.lit(0xFFFFFFFF))


def _quarters(key: Column, value: Column) -> Column:
    """Keys of the two quarters of the half that `key` wasn't made of."""
    other = F.when(F.shiftright(key, 32) == 1, _half(value, 0)).otherwise(_half(value, 1))
    return F.concat(_ball(other.bitwiseAND(F.lit(0xFFFF)), 16, 1), _ball(F.shiftright(other, 16), 16, 2))


def _spanning(prints: np.ndarray, most: int) -> Iterable[tuple[int, int]]:
    """Links of at most `most` bits that connect whatever such links connect, fewer than there are fingerprints."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= most  # signed numbers are counted by their absolute value
            if near.any():
                found = rest[near]
                yield from ((one, x) for x in found)
                reached.extend(found)
                rest = rest[~near]


def near_links(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most `most` bits, 3 or fewer.

    Not every such pair is listed, but every two that are connected through such pairs
    are connected through the listed ones.
    """
    entry = F.concat(_ball(_half(F.col("print"), 0), 32, 0), _ball(_half(F.col("print"), 1), 32, 1))
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Fingerprints are small and their keys many: few input bytes must not mean few tasks.
    # An expression of its own, as Spark drops a repartition by what the rows are grouped by.
    distinct = prints.select("print").distinct().repartition(tasks, F.xxhash64("print"))
    entries = distinct.select("print", F.explode(entry).alias("key"))
    crowded = stored(entries.groupBy("key").count().where(F.col("count") > KEY_ENTRIES).select("key"))
    within = entries.join(crowded, "key", "left_semi").select("print", "key", F.explode(_quarters(F.col("key"), F.col("print"))).alias("part"))
    alone = entries.join(crowded, "key", "left_anti").withColumn("part", F.lit(0).cast("long"))
    groups = alone.unionByName(within).groupBy("key", "part").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [p for x in batch["prints"] for p in _spanning(np.asarray(x, np.int64), most)]
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return groups.select("prints").mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) for every document.

    Documents are connected if a chain of fingerprints leads from one to the other with
    at most `most` differing bits a step; `component_id` is the smallest doc_id among
    them. Null, empty and blank texts share fingerprint 0. Document ids are unique.
    """
    prints = stored(fingerprints(docs, width))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(prints, most))
    rooted = first.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    known = stored(rooted.join(least, "root").select("print", "component_id"))
    return prints.join(known, "print").select("doc_id", "print", "component_id")


def keep_one_each(docs: DataFrame, width: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; documents without an id stay.

    Of rows with the same doc_id, the one with the least text counts.
    """
    docs = one_row_each(docs)
    others = near_duplicates(docs, width, most).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")
