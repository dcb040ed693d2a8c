"""Near-duplicate embeddings against all cosines, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from carelake.llm import embeddings

SCHEMA = "vec_id long, embedding array<double>, component_id string"


def expected(rows, limit):
    """(vec_id, n_links, component_id, kept) for each row by comparing all pairs."""
    size = max(len(v or ()) for _, v in rows)
    good = [i for i, (k, v) in enumerate(rows) if k is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    wide = np.zeros((len(rows), size))
    for i in good:
        wide[i, : len(rows[i][1])] = np.array(rows[i][1]) / np.abs(rows[i][1]).max()
        wide[i] /= math.sqrt(wide[i] @ wide[i])
    near = wide @ wide.T >= limit
    np.fill_diagonal(near, False)
    low = [k for k, _ in rows]
    for _ in rows:
        low = [min([low[i], *(low[j] for j in np.flatnonzero(near[i]))]) if near[i].any() else low[i] for i in range(len(rows))]
    return sorted(((k, int(n.sum()), c, k == c) for (k, _), n, c in zip(rows, near, low, strict=True)), key=repr)


def made_up(size=24, seed=2):
    """Groups of near copies, chains whose ends are far apart, exact copies, and single vectors."""
    random = np.random.default_rng(seed)
    rows = []
    for _ in range(12):
        centre = random.normal(size=size)
        rows += [centre + random.normal(size=size) * random.choice([0.02, 0.1, 0.2]) for _ in range(15)]
        step = random.normal(size=size)
        rows += [centre + step * t for t in np.arange(0, 3, 0.2)]
    rows += [rows[3]] * 20 + [rows[3] * 1e200] + list(random.normal(size=(60, size)))
    return [(int(i), v.tolist()) for i, v in zip(random.permutation(len(rows)), rows, strict=True)]


@pytest.mark.parametrize("block", [embeddings.BLOCK, 5])
def test_links_and_groups(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    odd = [None, [], [0.0] * 24, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0], [2.0, 0.0], [-1.0], [0.0, -0.0, 5.0]]
    rows = [*made_up(), *((1000 + i, v) for i, v in enumerate(odd)), (1006, [0.0, 0.0, 7.0]), (1006, [1.0])]
    table = spark.createDataFrame([(k, v, "own") for k, v in rows], SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in embeddings.near_duplicates(table).collect()), key=repr)
    assert got == expected(rows, 0.95)


def test_rows_without_id_stay(spark):
    rows = [(None, [1.0, 2.0]), (None, None), (4, [1.0, 2.0])]
    got = embeddings.near_duplicates(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(None, 0, None, True), (None, 0, None, True), (4, 0, 4, True)], key=repr)


def test_recall_at_the_limit():
    random = np.random.default_rng(8)
    for size, count in ((64, 500), (64, 10**6), (256, 10**9)):
        one = embeddings.units(random.normal(size=(400, size)))
        side = random.normal(size=one.shape)
        side = embeddings.units(side - (side * one).sum(1, keepdims=True) * one)
        near = 0.95 * one + math.sqrt(1 - 0.95**2) * side
        hashes, tables = embeddings.plan(size, count, 0.95)
        met = np.zeros(len(one), bool)
        for t in range(tables):
            met |= (embeddings.table_keys(one, t, hashes)[:, :, None] == embeddings.table_keys(near, t, hashes)[:, None]).any((1, 2))
        assert met.mean() > 0.99


def test_empty_table(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
