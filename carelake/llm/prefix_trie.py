"""The trie of all openings that conversations share, with totals for each subtree.

Van Emde Boas recursion over the depth of the trie. Sequences of turns are cut at half
their greatest depth, and each cut prefix gets a name; what lies above the cut and the
forests below it are cut again in the same step, until every turn has a name. Equal
openings have equal names, so one grouping merges all sequences into nodes. On the way
back the recursion joins blocks of nodes: the roots of a lower forest give their totals to
the nodes above them, up to the root of the upper trie. A node passes its totals on
once, to the turns of one block, so a trie of depth d takes log(d) steps, not d.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import stored
from carelake.llm.text import words

# Hexadecimal digits of a name: 128 bits of a SHA-256 hash.
NAME = 32
ROOT = ""


def by_conversation(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns of each conversation as an array of (role, text).

    Turns go by `turn`, nulls first, equal ones by role and text. Null roles and texts are
    empty. Rows without a conv_id belong to no conversation and are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    said = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(said.alias("turns"))


def _digest(text: Column) -> Column:
    return F.left(F.sha2(text, 256), F.lit(NAME))


def _cut(names: Column, turns: Column, half: int) -> Column:
    """Names twice as dense: after each named depth comes the depth `half` further down.

    `names` holds those of depths 0, 2 * half, 4 * half and so on; each is the root of a
    block whose upper half ends at the new depth.
    """
    def below(root: Column, block: Column) -> Column:
        upper = F.slice(turns, block * 2 * half + 1, half)
        return F.array(root, _digest(F.concat(root, F.array_join(upper, ""))))

    known = (F.size(turns) / half).cast("int") + 1
    return F.slice(F.flatten(F.transform(names, below)), F.lit(1), known)


def name_openings(conversations: DataFrame) -> tuple[DataFrame, int]:
    """(conv_id, names, words) with the name and the words of the last turn for depths 0, 1, 2..., and the trie's height."""
    said = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.transform(said, lambda t: _digest(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    sizes = F.concat(F.array(F.lit(0)), F.transform(said, lambda t: F.size(words(text(t)))))
    rows = stored(conversations.select("conv_id", turns.alias("turns"), sizes.alias("words")))
    height = 1
    while height <= (rows.agg(F.max(F.size("turns"))).first()[0] or 0):
        height *= 2
    rows = rows.withColumn("names", F.array(F.lit(ROOT)))
    half = height // 2
    while half:
        rows = rows.withColumn("names", _cut(F.col("names"), F.col("turns"), half))
        half //= 2
    return rows.select("conv_id", "names", "words"), height


def _nodes(named: DataFrame) -> DataFrame:
    """Nodes with what their own members tell; `above` holds the names of the nodes that get the node's totals."""
    depth = F.col("depth")
    block = depth.bitwiseAND(-depth)  # the node is the root of a forest below an upper half of this height
    rows = named.select("conv_id", "names", F.posexplode("words").alias("depth", "words"))
    rows = rows.select(
        "conv_id", "depth", "words", F.element_at("names", depth + 1).alias("name"), F.slice("names", depth - block + 1, block).alias("above"),
        (F.size("names") > depth + 1).alias("goes_on"),
    )
    merged = rows.groupBy("name", "depth", "above", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("goes_on").alias("goes_on")
    )
    return merged.select(
        "name", "depth", "above", "conv_id", "n_convs", F.lit(0).cast("long").alias("n_children"), F.when(F.col("goes_on"), 0).otherwise(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )


def _graft(nodes: DataFrame, half: int) -> DataFrame:
    """Adds the totals of the forests under each upper half of `half` depths to the nodes above them."""
    totals = ("n_children", "n_leaves", "saved_tokens")
    lower = nodes.where(F.col("depth") % (2 * half) == half)
    given = lower.select(F.posexplode("above").alias("place", "name"), "n_leaves", "saved_tokens")
    given = given.withColumn("n_children", (F.col("place") == half - 1).cast("long"))  # the last one is the parent
    sums = given.groupBy("name").agg(*[F.sum(t).alias(f"more_{t}") for t in totals])
    added = [(F.col(t) + F.coalesce(f"more_{t}", F.lit(0))).alias(t) for t in totals]
    return nodes.join(sums, "name", "left").select("name", "depth", "above", "conv_id", "n_convs", *added)


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of `conversations`, and the node at which each conversation ends.

    `conversations` has a row (conv_id, turns) for each one, with an array of (role, text);
    null or empty arrays have no turns and end at the root, null roles and texts are empty.
    Each different opening of d turns is a node of depth d. Nodes have a `name`, conv_id
    (the smallest member, null if all are), depth, parent (its name) and parent_conv_id,
    n_convs (conversations that start with the opening), n_children, and for the subtree
    under and with the node n_leaves (nodes without children) and saved_tokens: the words
    of each last turn times the members after the first, which is what storing every
    shared turn once saves. Rows that repeat a conv_id are conversations of their own. An
    empty table gives no nodes.

    The second table is (conv_id, name).
    """
    named, height = name_openings(conversations)
    nodes = stored(_nodes(named))
    half = 1
    while half < height:
        nodes = stored(_graft(nodes, half))
        half *= 2
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.withColumn("parent", F.when(F.col("depth") > 0, F.element_at("above", -1))).drop("above")
    return linked.join(parents, "parent", "left"), named.select("conv_id", F.element_at("names", -1).alias("name"))
