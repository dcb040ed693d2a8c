"""The corpus operators against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))

import expected
from carelake.llm import chat, decontamination, language_model, mixing, packing, personal_data, quality, simhash, warc
from carelake.llm.queries import ranks_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"
LINE = " ".join(f"Word{i}" for i in range(80))
# Made-up texts: repeated, edited, empty, null and very long ones, with invented personal data.
TEXTS = [
    LINE, LINE, LINE.replace("Word40", "other"), f"before it {LINE} and after", None, "", "  \n\t ", "one two", "a b c d e " * 9,
    "same line here\nsame line here\nÉté is ÉTÉ x", "mail a.b@x.org_c@y.net or +1 (555) 123-4567, 10.0.0.256 10.0.0.25.7 4111 1111 1111 1111",
    "iban GB82 WEST 1234 5698 7654 32 and 4111111111111112", "7" * 50_000, "x@" * 20_000, "### $$$ the %%% " * 20, "word " * 3000,
]
ITEMS = [(1, " ".join(f"word{i}" for i in range(20, 35))), (2, "ONE, two!"), (2, "ONE, two!"), (3, None), (4, "nowhere at all"), (5, "")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, ["a", "b", None][i % 3], None, "own") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_quality_measures(docs):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.document.doc_id: tuple(r.quality[n] for n in names) for r in quality.judge(docs).collect()}
    assert got == {i: expected.measures(t) for i, t in enumerate(TEXTS)}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {0, 1, 2, 3}


def test_personal_data_spans(docs):
    got = {r.doc_id: [(x.start, x.rank, x.end, x.kind) for x in r.personal_data] for r in personal_data.find_personal_data(docs).collect()}
    assert {i: [x for x in spans if x[3] in expected.PATTERNS] for i, spans in got.items()} == {i: expected.personal(t) for i, t in enumerate(TEXTS)}
    assert [x[3] for x in got[11]] == ["iban"]
    assert "GB82" not in personal_data.redact(docs).where("doc_id = 11").first().text


def test_leaks(docs, items):
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.leaks(docs, items).collect()}
    assert got == {i: expected.leaked(t, ITEMS) for i, t in enumerate(TEXTS)}
    assert decontamination.leaks(docs, items.where("false")).where("contaminated").count() == 0


def test_near_duplicates(docs):
    got = {r.doc_id: (r.print % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: expected.simhash(t) for i, t in enumerate(TEXTS)}
    groups = expected.groups(prints, 3)
    assert got == {i: (prints[i], groups[i]) for i in prints}


def test_near_links_connect_crowded_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "KEY_ENTRIES", 3)
    random = np.random.default_rng(5)
    prints = {i: int(x) for i, x in enumerate(np.unique(random.integers(0, 2**12, 150) * 2**26 + random.integers(0, 4, 150)))}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints.values()], "print long"), 3).collect()
    root = {p: p for p in prints.values()}
    for a, b in links * 20:
        root[a] = root[b] = min(root[a], root[b])
    groups = expected.groups(prints, 3)
    assert len({root[p] for p in root}) == len(set(groups.values()))


def test_links_by_the_highest_bit(spark):
    prints = [5, 5 - 2**63, 4 - 2**63, 0x5555555555]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert {x for link in links for x in link} == {5, 5 - 2**63, 4 - 2**63}
    assert len(links) >= 2


def test_mix_reaches_its_targets(docs):
    rows = mixing.taken_words(docs).collect()
    sizes = [sum(r.size for r in rows if r.doc_id % 3 == k) for k in range(3)]
    wanted = expected.targets(sizes, [5, 2, 1], 1.5)
    for k in range(3):
        own = [r for r in rows if r.doc_id % 3 == k]
        assert own[0].target == pytest.approx(wanted[k])
        assert abs(sum(r.taken for r in own) - wanted[k]) < 1
    assert all(r.taken <= 2 * r.size for r in rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(expected.WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_mix_is_interleaved(spark):
    # Made-up documents: source "a" is small and taken twice.
    rows = [(i, f" {i}:0\n\n" + "  ".join(f"{i}:{k}" for k in range(1, 700)), "a" if i < 20 else "b") for i in range(120)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4), (5, 2), 1.0).collect()
    sources = [r.source for r in mixed for _ in r.text.split()]
    share, step = sources.count("a") / len(sources), 16 * mixing.BLOCK_WORDS
    assert sources.count("a") == 2 * 20 * 700
    for at in range(0, len(sources) - step, step):
        assert abs(sources[at : at + step].count("a") / step - share) < 0.13
    places = [i for i, r in enumerate(mixed) if r.doc_id == 3]
    assert places[-1] - places[0] > len(mixed) / 4  # the repeat comes after the rest of its source
    parts = [r for r in mixed if r.doc_id == 3]
    half = [r.text for r in parts[: len(parts) // 2]]
    assert sorted("".join(half)) == sorted(rows[3][1]) and all(x in rows[3][1] for x in half)


def test_repeated_ids_count_once(spark):
    rows = [(1, "one two three four", "a"), (1, "one two three four", "a"), (2, "other words are here", "a"), (2, "one two three four", "a"), (None, "no id", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(str(r.doc_id) for r in simhash.keep_one_each(table).collect()) == ["1", "None"]
    unique = spark.createDataFrame([rows[0], rows[3]], table.schema)
    assert sorted(mixing.mix(table.where("doc_id is not null")).collect()) == sorted(mixing.mix(unique).collect())
    assert mixing.taken_words(table.where("doc_id is not null")).count() == 2


def test_packing_loses_nothing(docs):
    encoder = packing.Encoder({bytes([i]): i for i in range(256)})
    assert encoder.encode("a b  c") == np.array([*b"a b  c", 256], "<u2").tobytes()
    pieces, length = {}, 64
    for r in packing.pack(docs, ranks_file(), length).collect():
        ids, positions = (np.frombuffer(x, "<u2") for x in (r.input_ids, r.position_ids))
        assert len(ids) == len(positions) == length
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.setdefault(doc, {})[offset] = ids[a:b].tolist()
    import base64

    with open(ranks_file(), "rb") as lines:
        model = packing.Encoder({base64.b64decode(t): int(n) for t, n in map(bytes.split, lines)}).model
    for i, text in enumerate(TEXTS):
        ids = [x for _, part in sorted(pieces[i].items()) for x in part]
        assert ids[:-1] == model.encode_ordinary(text or "") and ids[-1] == model.n_vocab


def test_best_fit_takes_the_tightest_room():
    assert packing.best_fit([6, 3, 5, 4, 2], 10) == [[0, 3], [2, 1, 4]]


def _made_up(name, n):
    return [f"{name}{i}" for i in range(n)]


def test_language_model_is_normalised_and_learns(docs, spark):
    random = np.random.default_rng(3)
    pairs = [f"{a} {a}x" for a in "pqrstuvw"]  # each word foretells the next
    rows = [(i, " ".join(random.choice(pairs, 60))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    totals = language_model.score(table, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert totals[0] > totals[1] * 0.9
    model = language_model.untrained(np.full(50, 1 / 50))._replace(nearer=0.7)
    for vectors in model[:2]:
        vectors[:] = random.normal(0, 1, vectors.shape)
    sums = language_model.normalisers(model, np.arange(len(model.context)))
    every = np.arange(50)
    for before, earlier in [(3, 9), (50, 50), (49, 3)]:  # ranks, "another word" and "none"
        chances = language_model.log_chances(model, sums, np.full(50, before), np.full(50, earlier + 51), every)
        assert np.exp(chances).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_grows_with_the_corpus():
    sizes = [language_model.vocabulary_size(n, n // 10) for n in (0, 10_000, 1_000_000, 100_000_000)]
    assert sizes == [0, 400, 4000, 40_000]
    before, earlier = language_model.contexts(np.array([0, 7, -1, 1, 2]), np.array([0, 3]), 5)
    assert before.tolist() == [6, 0, 5, 6, 1] and earlier.tolist() == [13, 13, 7, 13, 13]


def test_language_model_on_few_words(spark):
    # Every text of two words over a, b, c and a word that was never seen; ids that aren't divisible by 5 are learnt from.
    learnt = [(5 * i + 1, t) for i, t in enumerate(["a b", "a b", "A c", "b", "a b", None, "c a b"] * 5)]
    asked = [(5 * i, f"{x} {y}".strip()) for i, (x, y) in enumerate((x, y) for x in ["a", "b", "c", "new"] for y in ["a", "b", "c", "new", ""])]
    table = spark.createDataFrame(learnt + asked, "doc_id long, text string").repartition(3)
    table = table.union(table.where("doc_id < 0"))  # some partitions hold no rows
    got = {r.doc_id: r for r in language_model.score(table, F.col("doc_id") % 5 == 0).collect()}
    counts = Counter(t for _, text in learnt for t in [*(text or "").lower().split(), ""])
    n, v = sum(counts.values()), len(counts)
    for i, text in learnt + asked:
        own = [*(text or "").lower().split(), ""]
        r = got[i]
        base = sum(np.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(own), sum(counts[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(base)
    whole = sum(10 ** r.score for r in got.values() if r.held_out)  # texts of one or two words from the four
    assert 0.3 < whole < 1
    assert sum(r.score for r in got.values() if not r.held_out) >= sum(r.base_score for r in got.values() if not r.held_out)


def test_chat_windows_give_everything_back(spark):
    # Made-up turns, some of which look like the template's own marks.
    texts = ["be kind", r"<|end|> \<|text|>", "| \\", "x " * 300, "last <", "|> end", None, "again"]
    roles = ["system", "user", "assistant", "user", "assistant", None, "user", "assistant"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts, strict=True))]
    made = chat.windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 50, 10).withColumn("turns", chat.read_turns(F.col("text")))
    made = made.withColumn("learnt", chat.read_loss(F.col("text"), F.col("loss"))).orderBy("window").collect()
    turns = [(t.role, t.text) for w in made for t in w.turns[w.n_repeated :]]
    assert turns == [(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
    assert [t for w in made for t in w.learnt] == [t for r, t in turns if r == "assistant"]
    assert len(made) > 1 and all(w.turns[0].role == "system" for w in made)


def test_chat_windows_fit_the_budget(spark):
    random = np.random.default_rng(6)
    # Made-up turns of 1 to 39 words, and one that is too long for any window.
    rows = [(c, t, "system" if t == 0 and c % 3 else ("user", "assistant")[t % 2], "word " * int(random.integers(1, 40))) for c in range(9) for t in range(40)]
    rows.append((4, 99, "user", "word " * 300))
    made = chat.windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 120, 30)
    sizes = []
    for r in made.withColumn("turns", chat.read_turns(F.col("text"))).collect():
        tokens = [len(t.text.split()) + 1 for t in r.turns]
        sizes.append(sum(tokens))
        assert sum(tokens) <= 120 or tokens[r.n_repeated :] == [301]
        assert sum(t for t, turn in zip(tokens[: r.n_repeated], r.turns, strict=False) if turn.role != "system") <= 30
    assert np.mean(sizes) > 60
    none = made.where("false").drop("turns")
    assert chat.windows(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == none.collect() == []


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_chat_keeps_turns_without_a_conversation(spark, broadcast):
    # Made-up turns.
    rows = [(c, i, "assistant" if i % 2 else "user", "word " * 30) for c in (None, 1) for i in range(6)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        made = chat.windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 70, 40).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    own = {c: sorted((r.window, r.text, r.n_repeated) for r in made if r.conv_id == c) for c in (None, 1)}
    assert own[None] == own[1] and len(own[1]) > 1


def test_archive_records(spark):
    page = "<html lang=en><head><title>A &amp; B</title></head><body><p>One<br>two</p><script>x</script><a href='/c'>c</a></body></html>"
    columns = "record_id string, target_uri string, warc_date string, status int, headers map<string,string>, body string, payload_digest string"
    rows = [("<urn:1>", "http://x.org/a", "2024-01-01T00:00:00Z", 200, {"Server": "s"}, page, "sha1:P"), ("<urn:2>", None, None, None, None, None, None)]
    got = {(r.refers_to, r.warc_type): r for r in warc.derive(spark.createDataFrame(rows, columns)).collect()}
    assert got["<urn:1>", "conversion"].content == "One\ntwo\nc"
    assert '"links": ["http://x.org/c"]' in got["<urn:1>", "metadata"].content and '"title": "A & B"' in got["<urn:1>", "metadata"].content
    head, body = bytes(got["<urn:1>", "conversion"].record).split(b"\r\n\r\n", 1)
    assert b"WARC-Refers-To: <urn:1>" in head and f"Content-Length: {len(body) - 4}".encode() in head
    assert got["<urn:2>", "conversion"].content == ""
