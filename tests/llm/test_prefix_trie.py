"""The trie of conversations against one built turn by turn, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from carelake.llm.prefix_trie import by_conversation, prefix_trie
from carelake.llm.queries import shared_openings

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, name string"


def expected(conversations):
    """Rows of shared_openings() from sets of members for every opening."""
    members = {}
    for conv, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((conv, len(path) == d))
    rows = []
    for path, own in members.items():
        under = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in under if p)
        ends = ",".join(str(c) for c in sorted(c for c, last in own if last))
        parent = min(c for c, _ in members[path[:-1]]) if path else None
        rows.append((
            min(c for c, _ in own), len(path), parent, len(own), sum(len(p) == len(path) + 1 for p in under), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()
        ))
    return rows


def check(spark, conversations):
    table = spark.createDataFrame([(c, t, "own") for c, t in conversations], SCHEMA).repartition(3)
    got = [tuple(r) for r in shared_openings(table).collect()]
    assert sorted(got, key=repr) == sorted(expected(conversations), key=repr)


def test_random_conversations(spark):
    choice = random.Random(4)
    made = [(i * 9000, [(choice.choice("ua"), choice.choice(["x", "x y", "", None])) for _ in range(choice.choice([0, 1, 3, 4, 9]))]) for i in range(120)]
    check(spark, [*made, (-5, None), (7, []), (8, [(None, "a b")] * 17), (9, [("", "a b")] * 16), (10, [("1:", "x")]), (11, [("1", ":x")])])


def test_many_copies_of_one(spark):
    check(spark, [(i, [("u", "same start"), ("a", "same end")]) for i in range(300)])


@pytest.mark.parametrize("rows", [[], [(None, 1, "u", "x")]])
def test_no_conversations(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie(by_conversation(turns))
    assert nodes.count() == ends.count() == 0


def test_turns_are_ordered(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "y"), (1, 2, "a", None), (1, 1, "c", "z"), (1, 1, "c", "z")]
    got = by_conversation(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert [tuple(t) for t in got.turns] == [("", "y"), ("c", "z"), ("c", "z"), ("a", ""), ("b", "x")]
