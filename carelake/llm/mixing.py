"""Mixing of sources to target weights with a low-discrepancy schedule.

The documents of a source are shuffled onto a line of words, which is cut into blocks
of equal length. The mix is a series of slots, each filled by one block. Slot t belongs
to the source whose share of the total holds the van der Corput point of t, so every
stretch of the mix, short or long, has the sources in nearly the wanted proportion. The
r-th slot of a source takes its r-th block, starting over at the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.ids import one_row_each
from carelake.llm.prefix import with_total_before
from carelake.llm.storage import stored
from carelake.llm.text import once, words

BLOCK_WORDS = 1024
SEED = 7
# Parts into which each source's shuffled documents, and the slots, are dealt.
PARTS = 4096
# Between a word and the white space after it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def source_targets(sources: DataFrame, ratio: float, most: float = 2.0) -> DataFrame:
    """Adds `target`: how many words each source gives to the mix.

    `sources` has a row for each source, with `weight` and `source_size`. The mix is
    `ratio` times as large as all sources together. Sources share it by weight, but none
    gives more than `most` times its size; what is left over is shared by the others.

    Where every source gives the lesser of its limit and weight * level, the level is
    the largest of those that result if the sources with the lowest limits for their
    weight are taken to be full.
    """
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), "source_no")
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * ratio - full) / rest
    return sources.withColumn("_level", level).withColumn(
        "target", F.least(limit, F.max("_level").over(everything) * F.col("weight"))
    ).drop("_level")


def _slots(sources: DataFrame) -> DataFrame:
    """(slot, source_no, turn): the order in which sources fill the mix; turn counts a source's slots from 0."""
    size, block = F.nullif("source_size", F.lit(0)), F.lit(BLOCK_WORDS)
    wanted = F.round("target").cast("long")
    blocks = F.greatest(F.floor(size / block), F.lit(1))
    rest = wanted % size
    needed = F.floor(wanted / size) * blocks + F.when(rest > 0, F.least(F.floor((rest - 1) / block), blocks - 1) + 1).otherwise(0)
    shares = sources.withColumn("needed", needed.cast("long")).where("needed > 0")
    upto = F.sum("needed").over(Window.orderBy("source_no"))
    shares = stored(shares.select("source_no", (upto - F.col("needed")).alias("low"), upto.alias("high")))

    count = shares.agg(F.max("high")).first()[0] or 0
    bits = max(1, (count - 1).bit_length())
    cell = max(0, bits - 10)  # points and shares meet in at most 1,024 cells
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(2**bits if count else 0).withColumnRenamed("id", "slot").withColumn("point", point)
    cells = shares.withColumn("cell", F.explode(F.sequence(F.shiftright("low", cell), F.shiftright(F.col("high") - 1, cell))))
    filled = points.withColumn("cell", F.shiftright("point", cell)).join(cells, "cell").where("low <= point and point < high")
    filled = filled.select("slot", "source_no", F.shiftright("slot", max(0, bits - 12)).alias("part"), F.lit(1).alias("one"))
    return with_total_before(filled, "source_no", "part", [F.col("slot")], "one", "turn").select("slot", "source_no", "turn")


def _pieces(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """(source_no, block, doc_id, low, high, at): the words low to high of a document that lie in a block from position `at` of the source's line."""
    order = F.xxhash64("doc_id", F.lit(SEED))
    docs = sizes.where("size > 0").select("doc_id", "source_no", "size", order.alias("order"), F.pmod(F.shiftright(order, 40), F.lit(PARTS)).alias("part"))
    placed = with_total_before(docs, "source_no", "part", [F.col("order"), F.col("doc_id")], "size", "begin")
    placed = placed.join(sources.select("source_no", F.greatest(F.floor(F.col("source_size") / BLOCK_WORDS), F.lit(1)).alias("blocks")), "source_no")
    block_of = lambda x: F.least(F.floor(x / BLOCK_WORDS), F.col("blocks") - 1)
    end = F.col("begin") + F.col("size")
    each = placed.withColumn("block", F.explode(F.sequence(block_of(F.col("begin")), block_of(end - 1))))
    low = F.greatest(F.col("block") * BLOCK_WORDS - F.col("begin"), F.lit(0))
    last = F.col("block") == F.col("blocks") - 1
    high = F.when(last, F.col("size")).otherwise(F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("begin"), "size"))
    return each.select("source_no", "block", "blocks", "doc_id", low.alias("low"), high.alias("high"), (F.col("begin") + low).alias("at"))


def schedule(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """(slot, at, doc_id, low, high): the mix by slot and place, as words low to high of documents.

    `sizes` has a row for each document: doc_id, source_no, size; `sources` a row for each
    source: source_no, source_size, target. The words that a source gives differ from its
    target by less than one. The same input gives the same mix.
    """
    targets = sources.select("source_no", "source_size", F.round("target").cast("long").alias("wanted"))
    pieces = _pieces(sizes, sources)
    turns = _slots(sources).join(targets.withColumn("blocks", F.greatest(F.floor(F.col("source_size") / BLOCK_WORDS), F.lit(1))).select("source_no", "source_size", "wanted", "blocks"), "source_no")
    turns = turns.select("slot", "source_no", "source_size", "wanted", F.floor(F.col("turn") / F.col("blocks")).alias("epoch"), (F.col("turn") % F.col("blocks")).alias("block"))
    left = F.col("wanted") - F.col("epoch") * F.col("source_size") - F.col("at")
    high = F.least(F.col("high"), F.col("low") + left)
    return turns.join(pieces, ["source_no", "block"]).select("slot", "at", "doc_id", "low", high.alias("high")).where("high > low")


def measured(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Sizes in words of the documents (doc_id, source_no, size) and of the sources
    (source_no, source, source_size). Sources are numbered by code points, null last."""
    sizes = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    numbers = sources.select(F.col("source").alias("_source"), "source_no")
    numbered = sizes.join(numbers, F.col("source").eqNullSafe(F.col("_source"))).select("doc_id", "source_no", "size")
    return numbered, sources


def cycled(weights: tuple[float, ...]) -> Column:
    """Weight of a source by its number, starting over after the last weight."""
    return F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights))


def _planned(docs: DataFrame, weights: tuple[float, ...], ratio: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of the documents, the sources with their targets, and the schedule."""
    sizes, sources = measured(docs)
    sources = stored(source_targets(sources.withColumn("weight", cycled(weights)), ratio))
    return sizes, sources, schedule(sizes, sources)


def taken_words(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), ratio: float = 1.5) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken.

    Null and empty texts have no words and are never taken. A document is taken at most
    twice, repeats are counted in `taken`. Of rows with the same doc_id, the one with the
    least text counts; documents without an id aren't taken.
    """
    docs = one_row_each(docs)
    sizes, sources, planned = _planned(docs, weights, ratio)
    taken = planned.groupBy("doc_id").agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    return sizes.join(sources, "source_no").join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), ratio: float = 1.5) -> DataFrame:
    """The mix in order, as documents and parts of documents with the documents' own columns.

    Rows follow the schedule, so every stretch of them has the sources in nearly their
    shares, and a document that is taken twice comes again only after the rest of its
    source. Documents are cut where a block ends; their parts, laid end to end, are the
    text as it was. Of rows with the same doc_id, the one with the least text counts.
    """
    docs = one_row_each(docs)
    sizes, _, planned = _planned(docs, weights, ratio)
    parts = planned.groupBy("doc_id").agg(F.collect_list(F.struct("slot", "at", "low", "high")).alias("parts"))
    own = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    each = own.join(parts.join(sizes.select("doc_id", "size"), "doc_id"), "doc_id")
    # Each word with the gap before it; a gap at the end of the text is an element of its own.
    pieces = F.split(F.col("document.text"), WORD_END)

    def cut(words: Column) -> Column:
        def text(part: Column) -> Column:
            end = F.when(part["high"] == F.col("size"), F.size(words)).otherwise(part["high"])
            return F.array_join(F.slice(words, (part["low"] + 1).cast("int"), (end - part["low"]).cast("int")), "")

        return F.transform("parts", lambda part: F.struct(part["slot"].alias("slot"), part["at"].alias("at"), text(part).alias("text")))

    rows = each.select(F.col("document").withField("text", F.lit(None).cast("string")).alias("document"), F.explode(once(pieces, cut)).alias("part"))
    return rows.orderBy("part.slot", "part.at").select(F.col("document").withField("text", F.col("part.text")).alias("document")).select("document.*")
