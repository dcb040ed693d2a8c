"""Packing of tokenised documents into training sequences of equal length.

Texts become token ids; documents longer than a sequence are split without loss. Pieces
are packed best-fit-decreasing: the longest piece first, each into the open sequence with
the least room that still holds it. A segment tree over room sizes finds that sequence.
Each task packs pools of a fixed number of tokens, so its memory doesn't grow with the
input and nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
POOL_TOKENS = 1 << 21
CACHED_WORDS = 1 << 19
# Splits text into the units that the byte-pair vocabularies were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = """input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"""


class Encoder(dict):
    """Token ids of texts as little-endian 16-bit numbers; remembers those of words.

    No unit of SPLIT goes on after a single space, so a text without double spaces can be
    encoded word by word. The text's end is marked by the first id after the vocabulary.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([len(ranks)], "<u2").tobytes()

    def whole(self, text: str) -> bytes:
        return np.array(self.model.encode_ordinary(text), "<u2").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if "  " in text:
            return self.whole(text) + self.end
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words)) + self.end


@lru_cache(maxsize=1)
def load_encoder(name: str) -> Encoder:
    """The encoder of a rank file that was sent to the executors."""
    with open(SparkFiles.get(name), "rb") as lines:
        return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class RoomTree:
    """Open sequences by their room, with a search for the least room that is enough."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room of at least `size`, no longer open; None if there is none."""
        at, count = size + self.leaves, self.count
        if not count[at]:
            while at > 1 and (at & 1 or not count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(sizes: Iterable[int], length: int) -> list[list[int]]:
    """Indexes of pieces for each sequence; no piece is longer than `length`."""
    sizes = list(sizes)
    packed: list[list[int]] = []
    rooms = RoomTree(length)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, sequence = rooms.take(sizes[i]) or (length, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(i)
        if room > sizes[i]:
            rooms.put(room - sizes[i], sequence)
    return packed


def _sequences(pieces: list[tuple[int | None, int, bytes]], length: int, pad: bytes) -> pd.DataFrame:
    rows = []
    for chosen in best_fit([len(ids) // 2 for _, _, ids in pieces], length):
        own = [pieces[i] for i in chosen]
        sizes = [len(ids) // 2 for _, _, ids in own]
        room = length - sum(sizes)
        positions = np.concatenate([np.arange(n, dtype="<u2") for n in [*sizes, room]])
        ends = np.cumsum([0, *sizes]).astype(np.int32)
        rows.append((b"".join([ids for _, _, ids in own] + [pad * room]), positions.tobytes(), ends, [d for d, _, _ in own], [o for _, o, _ in own]))
    return pd.DataFrame(rows, columns=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"])


def pack(docs: DataFrame, ranks_file: str, length: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each packed sequence of `length` tokens, at most 65,536.

    - `input_ids`: `length` token ids, little-endian and 16 bits each; rows laid end to
      end are the id matrix. What no piece fills holds the end mark.
    - `position_ids`: as many positions, starting over at each piece and at the filling.
    - `cu_seqlens`: 0 and the end of each piece; what follows the last is filling.
    - `doc_ids`, `doc_offsets`: each piece's document and its first token's place there.

    `ranks_file` is a byte-pair vocabulary of fewer than 65,536 tokens, with a token in
    base 64 and its id on each line, at a path that Spark can read. Each document ends
    with an end mark, so null and empty texts are that mark alone. Repeated rows are
    packed as often as they are there. An empty table gives no sequences.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(ranks_file)
    name = ranks_file.rstrip("/").rsplit("/", 1)[-1]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(name)
        pool: list[tuple[int | None, int, bytes]] = []
        held = 0
        for batch in batches:
            for doc, content in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(content or "")
                for at in range(0, len(ids), 2 * length):
                    pool.append((doc and int(doc), at // 2, ids[at : at + 2 * length]))
                held += len(ids) // 2
                if held >= POOL_TOKENS:
                    yield _sequences(pool, length, encoder.end)
                    pool, held = [], 0
        if pool:
            yield _sequences(pool, length, encoder.end)

    # As strings: pandas would make floating-point numbers of ids beside a null.
    return docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text")).mapInPandas(packed, SCHEMA)
