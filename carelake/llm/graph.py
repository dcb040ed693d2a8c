"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored

# Tasks that share the links of one node.
SPREAD = 8


def _with_smallest(links: DataFrame) -> DataFrame:
    """Adds to each link (node, other) the smallest node among `node` and all its others.

    A node may own most links of the table, so its links are dealt over SPREAD tasks.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"))
    return links.withColumn("share", F.pmod(F.hash("other"), F.lit(SPREAD))).join(smallest, ["node", "share"])


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _with_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    joined = _with_smallest(down)
    ends = F.explode(F.array("node", "other")).alias("node")
    return joined.select(ends, F.col("low").alias("other")).where("node <> other").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: the smallest node that it reaches.

    `links` has two columns of integers; order, repeats and self-links don't matter,
    and rows with a null are no links. Links are rewired in turn to each node's
    smallest neighbour, from above and from below, until every component is a star
    around its smallest node; each round is stored in the shared folder. Roots aren't
    listed themselves.
    """
    left, right = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stored(links.select(left.alias("node"), right.alias("other")).where("node <> other").distinct())
    before = None
    while True:
        sign = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if sign == before or not sign[0]:
            return links.withColumnRenamed("other", "root")
        before = sign
        links = stored(_small_star(_large_star(links)))
