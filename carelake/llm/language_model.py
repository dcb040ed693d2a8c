"""Scores of texts under a log-bilinear language model trained on the corpus itself.

The score of a next word is the product of its vector and the vector of a word before it,
plus a bias. The word right before and the one before that each give a prediction of their
own, and the model mixes the two. Noise-contrastive estimation trains the vectors without
normalising: the model learns to tell words of the corpus from words drawn by frequency.
Each task trains on its share of the documents, and the results are averaged. The sum that
turns scores into probabilities depends on one word before alone, so batched matrix products
compute it once for each word.

The most frequent words have vectors, more of them in larger corpora. All others are one
further outcome, whose probability they share by their counts in the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored

# Words whose counts every task holds; those of rarer words are joined.
HELD_WORDS = 1 << 18
# Words with vectors for each square root of a corpus token, as far as tasks hold words: sums over
# all pairs of them then take time in proportion to the corpus.
GROWTH = 4
# Tokens in the share of a task for each word with vectors, so that results stay smaller than the texts.
SHARE = 100
DIMENSIONS = 32
NOISE = 32
LOG_NOISE = np.float32(np.log(NOISE))
BATCH = 4096
POOL = 1 << 18
RATE = 0.1
# Spread of the outcomes' first vectors.
SPREAD = 0.3
COUNTER_WORDS = 1 << 19
# Contexts whose sums are computed, and tokens that are scored, in one go.
CONTEXT_BLOCK = 64
TOKEN_BLOCK = 1 << 16
# Stands for the end of a text in the table of words.
END = ""


class Model(NamedTuple):
    """Vectors of the words before (see `contexts`) and of the outcomes, and how much the nearer word counts."""

    context: np.ndarray
    outcome: np.ndarray
    bias: np.ndarray
    nearer: float


class Ids(dict):
    """Ranks of words by frequency; -1 for words that aren't held."""

    def __missing__(self, word: bytes) -> int:
        return -1


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, A-Z lower-cased, then its end."""
    return [*(text or "").encode().lower().split(), b""]


def _rows(counts: Counter[bytes]) -> Iterator[pd.DataFrame]:
    """The counts as tables of bounded size; none for no counts, as an empty column would lack its type."""
    for some in batched(counts.items(), TOKEN_BLOCK):
        yield pd.DataFrame({"word": [w.decode() for w, _ in some], "n": [n for _, n in some]})


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all documents; END counts the documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text))
                if len(counts) >= COUNTER_WORDS:
                    yield from _rows(counts)
                    counts.clear()
        yield from _rows(counts)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The most frequent words and their counts, by rank; HELD_WORDS or fewer.

    Words are first counted by the size of their counts, in steps of a fifth, which gives
    the least count that few enough words have.
    """
    step = F.floor(F.log2("n") * 4)
    sizes = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # a few hundred at most
    within = [r["step"] for r, n in zip(sizes, np.cumsum([r["count"] for r in sizes]), strict=True) if n <= HELD_WORDS]
    found = counts.where(step >= within[-1] if within else F.lit(False)).select("word", "n").toArrow().to_pandas()
    found = found.sort_values(["n", "word"], ascending=[False, True])
    return [w.encode() for w in found["word"]], found["n"].to_numpy(np.int64)


def vocabulary_size(n_tokens: int, n_words: int) -> int:
    """How many words have vectors in a corpus of so many tokens and distinct words."""
    return min(int(GROWTH * n_tokens**0.5), n_words, HELD_WORDS)


def contexts(ids: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the word before each token and of the one before that.

    Each has `size` rows for words by rank, then "another word" and "none".
    """
    seen, none = outcomes(ids, size), size + 1
    before, earlier = np.r_[none, seen[:-1]], np.r_[none, none, seen[:-2]][: len(ids)]
    before[starts] = earlier[starts] = none
    second = starts + 1
    earlier[second[second < len(ids)]] = none
    return before, earlier + size + 2


def outcomes(ids: np.ndarray, size: int) -> np.ndarray:
    return np.where((ids < 0) | (ids >= size), size, ids)


def untrained(frequency: np.ndarray) -> Model:
    """Predicts each outcome by its frequency, whatever comes before."""
    start = np.random.default_rng(0).normal(0, SPREAD, (len(frequency), DIMENSIONS)).astype(np.float32)
    return Model(np.zeros((2 * len(frequency) + 2, DIMENSIONS), np.float32), start, np.log(frequency).astype(np.float32), 0.5)


def _step(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, change: np.ndarray) -> None:
    """Adds the changes to their rows, each row at its own falling rate."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.r_[0, np.flatnonzero(np.diff(rows)) + 1]
    sums, rows = np.add.reduceat(change[order], starts), rows[starts]
    squares[rows] += (sums * sums).mean(1)
    table[rows] += RATE * sums / np.sqrt(squares[rows] + 1e-6)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def train(model: Model, frequency: np.ndarray, pools: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[Model, np.ndarray, np.ndarray]:
    """Trains on pools of (before, earlier, outcome), changing the vectors in place.

    Returns the model and how often each context and each outcome was seen.
    """
    random = np.random.default_rng(1)
    chances = np.cumsum(frequency)
    squares = [np.zeros(len(t), np.float32) for t in model[:2]]
    seen = [np.zeros(len(t), np.int64) for t in model[:2]]
    nearer = model.nearer
    for pool in pools:
        order = random.permutation(len(pool[0]))
        for rows, counted in zip(pool, (seen[0], seen[0], seen[1]), strict=True):
            counted += np.bincount(rows, minlength=len(counted))
        for at in range(0, len(order), BATCH):
            *before, word = (p[order[at : at + BATCH]] for p in pool)
            noise = np.minimum(np.searchsorted(chances, random.random(NOISE), "right"), len(chances) - 1)
            target, others = model.outcome[word], model.outcome[noise]
            scores, to_word, to_noise = [], 0, 0
            for rows in before:
                context = model.context[rows]
                scores.append(np.einsum("ij,ij->i", context, target))
                # The bias is the log of the noise's own frequency, so both cancel out.
                own = 1 - _sigmoid(scores[-1] - LOG_NOISE)[:, None]
                false = -_sigmoid(context @ others.T - LOG_NOISE)
                to_word, to_noise = to_word + own * context, to_noise + false.T @ context
                _step(model.context, squares[0], rows, own * target + false @ others)
            _step(model.outcome, squares[1], np.r_[word, noise], np.concatenate([to_word, to_noise]))
            share = _sigmoid(scores[0] - scores[1] + np.float32(np.log(nearer / (1 - nearer)))).mean()
            nearer = float(np.clip(0.99 * nearer + 0.01 * share, 0.01, 0.99))
    return model._replace(nearer=nearer), *seen


def _pools(texts: Iterable[pd.Series], ids: Ids, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    held, count = [], 0
    for series in texts:
        for text in series:
            held.append(np.fromiter(map(ids.__getitem__, tokens(text)), np.int64))
            count += len(held[-1])
            if count >= POOL:
                yield _pool(held, size)
                held, count = [], 0
    if held:
        yield _pool(held, size)


def _pool(held: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    every = np.concatenate(held)
    starts = np.cumsum([0, *map(len, held[:-1])])
    return (*contexts(every, starts, size), outcomes(every, size))


def fit(docs: DataFrame, words, frequency: np.ndarray, n_tokens: int) -> Model:
    """The model trained on all of `docs`, which hold `n_tokens`; `words` is a broadcast list of held words by rank."""
    size = len(frequency) - 1

    def one_share(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = Ids(zip(words.value, range(len(words.value)), strict=True))
        model, *seen = train(untrained(frequency), frequency, _pools((b["text"] for b in batches), ids, size))
        weight = np.concatenate(seen)
        rows = np.flatnonzero(weight)
        vectors = np.concatenate(model[:2])
        for at in range(0, len(rows), BATCH):
            some = rows[at : at + BATCH]
            yield pd.DataFrame({"row": some, "vector": list(vectors[some]), "weight": weight[some].astype(float)})
        if len(rows):
            yield pd.DataFrame({"row": [-1], "vector": [np.full(DIMENSIONS, model.nearer, np.float32)], "weight": [float(seen[1].sum())]})

    shares = docs.select("text").coalesce(max(1, n_tokens // (SHARE * (size + 1))))
    shares = shares.mapInPandas(one_share, "row int, vector array<float>, weight double").repartition("row")
    mean = Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")), F.col("weight"))
    found = shares.groupBy("row").agg(vector_to_array(mean, "float32").alias("vector")).toArrow()  # a row for each word with vectors
    rows = found["row"].to_numpy()
    vectors = found["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    model = untrained(frequency)
    n_contexts = len(model.context)
    of_context = (rows >= 0) & (rows < n_contexts)
    model.context[rows[of_context]] = vectors[of_context]
    model.outcome[rows[rows >= n_contexts] - n_contexts] = vectors[rows >= n_contexts]
    return model._replace(nearer=float(vectors[rows < 0][0, 0])) if len(rows) else model


def normalisers(model: Model, rows: np.ndarray) -> np.ndarray:
    """For each of these contexts: the log of the sum of all outcomes' exponentials."""
    scores = model.context[rows] @ model.outcome.T
    scores += model.bias
    top = scores.max(1)
    scores -= top[:, None]
    return top + np.log(np.exp(scores, out=scores).sum(1))


def log_chances(model: Model, sums: np.ndarray, before: np.ndarray, earlier: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each outcome after the two words before it."""
    target = model.outcome[word]
    near, far = (np.einsum("ij,ij->i", model.context[rows], target) - sums[rows] for rows in (before, earlier))
    return np.logaddexp(near + np.log(model.nearer), far + np.log(1 - model.nearer)) + model.bias[word]


def score(docs: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all documents; those where `held_out` is false are learnt from.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens that occur in
    the training documents), train_tokens, base_score (under word frequencies alone) and
    score (under the model). Null and empty texts are their end alone. Words that were
    never seen share the chance of half an occurrence. Document ids are unique.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    learnt = docs.where("not held_out")
    counts = stored(word_counts(learnt))
    n_all, n_words = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    held, held_n = frequent(counts)
    size = vocabulary_size(n_all, len(held))
    n_rare, rare_words = n_all - int(held_n[:size].sum()), n_words - size
    frequency = np.r_[held_n[:size] + 0.5, n_rare + 0.5 * (rare_words + 1)]
    frequency /= frequency.sum()

    words = spark.sparkContext.broadcast(held)
    model = fit(learnt, words, frequency, n_all)
    trained = spark.sparkContext.broadcast(model)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = np.array_split(batch["id"].to_numpy(), len(batch) // CONTEXT_BLOCK + 1)
            yield pd.DataFrame({"id": batch["id"], "total": np.concatenate([normalisers(trained.value, b) for b in blocks])})

    totals = spark.range(len(model.context)).mapInPandas(sums, "id long, total float").toArrow()
    log_sums = np.empty(len(model.context), np.float32)
    log_sums[totals["id"].to_numpy()] = totals["total"].to_numpy()
    log_sums = spark.sparkContext.broadcast(log_sums)
    base_all, rare_all = np.log10(n_all + 0.5 * (n_words + 1)), np.log10(n_rare + 0.5 * (rare_words + 1))
    base_log = np.r_[np.log10(held_n + 0.5), 0.0]  # the last is for words that aren't held

    @F.pandas_udf("n_tokens long, n_held long, base double, model double, words array<string>, times array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids = Ids(zip(words.value, range(len(words.value)), strict=True))
        for batch in batches:
            rows = []
            for content in batch:
                own = tokens(content)
                ranks = np.fromiter(map(ids.__getitem__, own), np.int64, len(own))
                word = outcomes(ranks, size)
                logs = base_log[ranks]
                places = (*contexts(ranks, np.array([0]), size), word)
                blocks = ([p[at : at + TOKEN_BLOCK] for p in places] for at in range(0, len(own), TOKEN_BLOCK))
                chance = sum(log_chances(trained.value, log_sums.value, *b).sum(dtype=float) for b in blocks) / np.log(10)
                rare = word == size
                others = Counter(own[i] for i in np.flatnonzero(ranks < 0))
                rows.append((
                    len(own), int((ranks >= 0).sum()), logs.sum() - base_all * len(own), chance + logs[rare].sum() - rare_all * rare.sum(),
                    [w.decode() for w in others], list(others.values()),
                ))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_held", "base", "model", "words", "times"])

    first = stored(docs.select("doc_id", "held_out", scored("text").alias("s")).select("doc_id", "held_out", "s.*"))
    others = first.select("doc_id", F.explode(F.arrays_zip("words", "times")).alias("x")).select("doc_id", F.col("x.words").alias("word"), F.col("x.times").alias("times"))
    seen = F.coalesce("n", F.lit(0))
    rest = others.join(counts, "word", "left").groupBy("doc_id").agg(
        F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_more"), F.sum(F.col("times") * F.log10(seen + 0.5)).alias("more")
    )
    more = F.coalesce("more", F.lit(0.0))
    return first.join(rest, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_held") + F.coalesce("n_more", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("model") + more).alias("score"),
    )
