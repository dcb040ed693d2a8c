"""The corpus jobs, each over the whole tables of a folder.

Every function takes a Spark session and a folder that holds `documents.parquet`,
`benchmark.parquet` and others, and returns a DataFrame. Jobs whose operator returns
texts or spans report them as counts and digests, which two runs can be compared by.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import chat, decontamination, embeddings, fill_middle, language_model, mixing, packing, personal_data, prefix_trie, quality, simhash, warc

RANKS = "byte_bpe_multi_50k.tiktoken"
# Kinds of personal data that are reported by number.
COUNTED = ("email", "ip", "card", "phone")
# Conversation ids that agree but for so many bits stand in one row while the members of a node are digested.
ID_BITS = 14


def ranks_file() -> str:
    """The vocabulary for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into sequences of equal length."""
    return packing.pack(_documents(spark, folder), ranks_file())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document, with sources weighing 5, 2, 1 in turn."""
    return mixing.taken_words(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score(_documents(spark, folder), held_out)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and which items those are."""
    found = decontamination.leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """One row a conversation, read back from its formatted windows: turns, texts to learn, and their digests."""
    def text_of(parts: Column) -> Column:
        return F.array_join(F.flatten(F.transform(F.sort_array(parts), lambda w: w["parts"])), "")

    made = chat.windows(conversations)
    turns = chat.read_turns(F.col("text"))
    read = made.select(
        "conv_id", "window", F.length("text").alias("chars"), F.slice(turns, F.col("n_repeated") + 1, F.size(turns)).alias("turns"),
        chat.read_loss(F.col("text"), F.col("loss")).alias("learnt"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        text_of(F.collect_list(F.struct("window", lines.alias("parts")))).alias("turns"),
        text_of(F.collect_list(F.struct("window", F.col("learnt").alias("parts")))).alias("learnt"),
    )
    return whole.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: numbers by kind, and all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = F.col("personal_data")
    counts = [number(k) for k in COUNTED]
    counted = F.filter(found, lambda x: x["kind"].isin(*COUNTED))
    return personal_data.find_personal_data(_documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(listed(counted), 256).alias("base_sha256"), listed(found).alias("spans")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it meets the quality rules."""
    q, failed = F.col("quality"), F.col("failed_rules")
    measures = [q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    basic = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    return quality.judge(_documents(spark, folder)).select("document.doc_id", *measures, basic.alias("base_failed"), (~basic & (F.size(failed) == 0)).alias("kept"))


def archive_derivatives(responses: DataFrame) -> DataFrame:
    """Metadata and plain-text records of web-archive responses."""
    return warc.derive(responses)


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts, form and digest of every document as a fill-in-the-middle text, and the digest of what is restored from it."""
    made = fill_middle.fill_in_middle(_documents(spark, folder))
    back = fill_middle.restore(F.col("text"), F.col("form"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    )


def _listed_ids(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256): the digest of the ascending, comma-joined ids that end at a node.

    Ids are joined in ranges first, then the hash reads a node's ranges one after another,
    so no row or task holds all ids of a node.
    """
    ranges = ends.groupBy("name", F.shiftright("conv_id", ID_BITS).alias("range")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    texts = ranges.select("name", "range", F.array_join("ids", ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch["name"], batch["ids"], strict=True):
                if own == name:
                    state.update(b",")
                else:
                    if name is not None:
                        done.append((name, state.hexdigest()))
                    name, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if name is not None:
            yield pd.DataFrame([(name, state.hexdigest())], columns=["name", "ends_sha256"])

    return texts.repartition("name").sortWithinPartitions("name", "range").mapInPandas(digest, "name string, ends_sha256 string")


def shared_openings(conversations: DataFrame) -> DataFrame:
    """A row for each node of the conversations' prefix trie, with a digest of the ids that end there."""
    nodes, ends = prefix_trie.prefix_trie(conversations)
    return nodes.join(_listed_ids(ends), "name", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links, group and whether it is the group's first for every embedding."""
    return embeddings.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
