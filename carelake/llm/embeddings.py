"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random, by three rounds of changed signs and a fast Hadamard
transform; its hash is the axis that it then lies nearest to, so vectors with a small angle
between them often agree. A key joins several hashes. Each vector is entered under its own
key and under those with second-best axes where the choice was close, in as many tables as
it takes to bring two vectors at the limit together with a chance of RECALL.

Vectors that meet under a key and agree in most signs of one more rotation are
candidates, and candidates that are connected form a group. Only inside a group are
vectors compared, each pair once and in double precision. Every linked pair that met at all
is counted, however often it met, and no list of pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.graph import components
from carelake.llm.storage import stored

MIN_COSINE = 0.95
RECALL = 0.999
SEED = 11
# Keys for each vector of which most buckets hold none or one.
ROOM = 4
# Rows of a bucket or group that are compared with each other at once.
BLOCK = 2048


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; their length is a power of two."""
    n, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        half *= 2
    return rows / math.sqrt(size)


def rotate(rows: np.ndarray, number: int) -> np.ndarray:
    """Rows under the random rotation of that number, the same in every task."""
    for signs in np.random.default_rng([SEED, number]).choice([-1.0, 1.0], (3, rows.shape[1])):
        rows = hadamard(rows * signs)
    return rows


def table_keys(rows: np.ndarray, table: int, hashes: int) -> np.ndarray:
    """Four keys of each row in a table: its own, and those with another axis for one or both of its closest choices."""
    n, size = rows.shape
    axes, gaps = np.empty((n, hashes, 2), np.int64), np.empty((n, hashes))
    line = np.arange(n)[:, None]
    for i in range(hashes):
        turned = rotate(rows, 1 + table * hashes + i)
        lengths = np.abs(turned)
        best = np.argpartition(-lengths, 1, axis=1)[:, :2]
        best = np.where(lengths[line, best[:, :1]] >= lengths[line, best[:, 1:]], best, best[:, ::-1])
        axes[:, i] = 2 * best + (turned[line, best] < 0)
        gaps[:, i] = lengths[line[:, 0], best[:, 0]] - lengths[line[:, 0], best[:, 1]]
    close = np.argsort(gaps, axis=1)
    scale = (2 * size) ** np.arange(hashes, dtype=np.int64)
    own = axes[:, :, 0] @ scale
    change = (axes[:, :, 1] - axes[:, :, 0]) * scale
    first, second = change[line[:, 0], close[:, 0]], change[line[:, 0], close[:, 1]]
    return np.stack([own, own + first, own + second, own + first + second], axis=1)


def plan(size: int, count: int, cosine: float) -> tuple[int, int]:
    """Hashes in a key, so that there are more keys than vectors, and tables, so that pairs at the limit meet.

    How often such pairs meet in a table is measured on random ones.
    """
    hashes = max(2, math.ceil(math.log(ROOM * max(count, 1), 2 * size)))
    hashes = min(hashes, int(62 / math.log2(2 * size)))
    random = np.random.default_rng(SEED)
    one, other = (units(random.normal(size=(1000, size))) for _ in range(2))
    across = units(other - (one * other).sum(1, keepdims=True) * one)
    near = cosine * one + math.sqrt(1 - cosine**2) * across
    met = [(table_keys(one, t, hashes)[:, :, None] == table_keys(near, t, hashes)[:, None]).any((1, 2)).mean() for t in range(4)]
    chance = min(max(float(np.mean(met)), 1e-3), 1 - 1e-9)
    return hashes, math.ceil(math.log(1 - RECALL) / math.log(1 - chance))


def units(rows: np.ndarray) -> np.ndarray:
    """Rows brought to length 1, also where squares would overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _rows(vectors: pd.Series, size: int) -> np.ndarray:
    """Vectors as rows of `size` numbers, shorter ones with zeros behind."""
    rows = np.zeros((len(vectors), size))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return units(rows)


def _connected(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table the first row that it reaches."""
    first, rest = np.full(len(near), -1), np.arange(len(near))
    while len(rest):
        start, reached = rest[0], rest[:1]
        while len(reached):
            first[reached] = start
            rest = rest[first[rest] < 0]
            reached = rest[near[np.ix_(reached, rest)].any(axis=0)]
    return first


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Adds columns i and j such that any two rows of a key meet under some (key, i, j), and two of different blocks only once.

    Keys with up to BLOCK rows are one block. Larger ones are dealt into blocks, and each
    row goes to every pair of blocks with its own; `block` is that one.
    """
    large = stored(rows.groupBy(key).count().where(F.col("count") > BLOCK).select(key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    one = [F.lit(0).alias(c) for c in ("block", "i", "j")]
    if large.isEmpty():
        return rows.select("*", *one)
    split = rows.join(large, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    split = split.select(*rows.columns, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return rows.join(large, key, "left_anti").select(*rows.columns, *one).unionByName(split)


def _candidates(distinct: DataFrame, size: int, hashes: int, tables: int, cosine: float) -> DataFrame:
    """Links (id, first) that connect all vectors which meet under a key and agree in most signs."""
    share = math.acos(cosine) / math.pi  # of signs that differ, on average
    most = math.ceil(64 * share + 4 * math.sqrt(64 * share * (1 - share)))

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _rows(batch["vector"], size)
            signs = np.packbits(rotate(rows, 0)[:, :64] > 0, axis=1).view(np.int64)[:, 0]
            for table in range(tables):
                keys = table_keys(rows, table, hashes)
                yield pd.DataFrame({"table": table, "key": keys.ravel(), "id": np.repeat(batch["id"].to_numpy(), 4), "signs": np.repeat(signs, 4)})

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for ids, signs in zip(batch["ids"], batch["signs"], strict=True):
                ids, signs = np.asarray(ids), np.asarray(signs, np.int64).view(np.uint64)  # signed numbers are counted by their absolute value
                first = _connected(np.bitwise_count(signs[:, None] ^ signs) <= most)
                apart = ids != ids[first]
                found.append(np.stack([ids[apart], ids[first][apart]], axis=1))
            yield pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["id", "first"])

    entries = distinct.select("id", "vector").mapInPandas(enter, "table int, key long, id long, signs long")
    entries = entries.select(F.xxhash64("table", "key").alias("key"), "id", "signs")
    met = _in_blocks(entries, "key").groupBy("key", "i", "j").agg(F.sort_array(F.collect_list(F.struct("id", "signs"))).alias("rows"))
    return met.where(F.size("rows") > 1).select("rows.id", "rows.signs").toDF("ids", "signs").mapInPandas(link, "id long, first long").distinct()


def _compare(groups: DataFrame, size: int, cosine: float) -> DataFrame:
    """(id, first, n): for each vector of a pair of blocks one that it is connected to, and how many it is linked to."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members, i, j in zip(batch["rows"], batch["i"], batch["j"], strict=True):
                rows = _rows(pd.Series([m["vector"] for m in members]), size)
                ids, copies, block = (np.array([m[c] for m in members]) for c in ("id", "copies", "block"))
                near = rows @ rows.T >= cosine
                np.fill_diagonal(near, False)
                if i != j:  # rows of one block are compared where i and j are that block
                    near &= block[:, None] != block
                yield pd.DataFrame({"id": ids, "first": ids[_connected(near)], "n": near @ copies})

    row = F.struct("id", "vector", "copies", "block")
    met = _in_blocks(groups, "root").groupBy("root", "i", "j").agg(F.collect_list(row).alias("rows"))
    return met.select("rows", "i", "j").mapInPandas(count, "id long, first long, n long")


def _valid(vector: Column) -> Column:
    """Whether a vector has a direction: only finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Two vectors are linked if their cosine is at least `cosine`. n_links counts the other
    vectors that one is linked to, component_id is the smallest vec_id that it reaches
    through links, and `kept` marks the rows where that is its own. Shorter vectors count
    as if zeros followed. Vectors that are null, empty or zero, or hold a null or a number
    that isn't finite, link with nothing, nor do rows without a vec_id, which are kept.
    Rows that repeat a vec_id are vectors of their own. Other columns are left out.
    """
    given = vectors.select("vec_id", F.col("embedding").alias("vector"))
    valid = _valid(F.col("vector")) & F.col("vec_id").isNotNull()
    # Exact copies are one vector, found again by a hash of 128 bits.
    same = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(SEED), "vector"))
    distinct = given.where(valid).groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("*", same.alias("same"), F.monotonically_increasing_id().alias("id")))
    count, longest = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    size = max(64, 1 << ((longest or 1) - 1).bit_length())
    roots = components(_candidates(distinct, size, *plan(size, count, cosine), cosine))
    grouped = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "id")
    compared = stored(_compare(distinct.select("id", "vector", "copies").join(grouped, "id"), size, cosine))
    linked = components(compared.select("id", "first")).withColumnRenamed("node", "id")
    found = distinct.select("same", "id", "vec_id", "copies").join(compared.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(linked, "id", "left")
    found = found.select("same", "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
    least = found.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    found = found.join(least, "root").select("same", "n_links", "component_id")
    return given.select("vec_id", F.when(valid, same).alias("same")).join(found, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
