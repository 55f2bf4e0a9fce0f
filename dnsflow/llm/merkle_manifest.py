"""A Merkle manifest of a corpus, with one version per changed document.

Documents are the leaves of one tree per source, in the order of their ids, and
the sources' roots are the leaves of a last tree.  Every ``ARITY`` consecutive
nodes have one parent, whose digest covers theirs.

The trees are persistent.  A changed leaf makes a version of its own, which
copies the leaf's ancestors and shares every other node with the original.
Nodes lie in aligned blocks of ``BLOCK_LEVELS`` levels, one row each, and the
top nodes of the blocks are dealt into blocks in turn.  A version is continued
from block to block by the siblings that its path meets, so no task holds more
than one block, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dnsflow.llm.tables import saved

ARITY = 3
BLOCK_LEVELS = 6
BLOCK_NODES = ARITY**BLOCK_LEVELS
_ROW_BITS = 33  # of Spark's increasing ids, which hold the partition above them


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' joined text, as lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, a node's place in its ``tree`` from 0, and the ``height`` of the tree.

    Nodes are dealt out by ranges of tree and order, so a large tree is spread
    over many tasks; its places follow from the number of nodes in each range.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = saved(ranges.withColumn("row", F.monotonically_increasing_id()), "manifest_order")
    dealt = dealt.withColumn("part", F.shiftright("row", _ROW_BITS))
    parts = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    powers = F.array(*(F.lit(ARITY**k) for k in range(40)))
    parts = parts.select(
        "tree", "part", (F.col("first") - F.coalesce(earlier, F.lit(0))).alias("shift"), F.sum("n").over(tree).alias("total"))
    parts = parts.select("tree", "part", "shift", F.size(F.filter(powers, lambda p: p < F.col("total"))).alias("height"))
    return dealt.join(parts, ["tree", "part"]).withColumn("at", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def _parents(level: Column) -> Column:
    starts = F.filter(F.transform(level, lambda _, i: i), lambda i: i % ARITY == 0)
    return F.transform(starts, lambda i: digest(F.array_join(F.slice(level, i + 1, ARITY), "")))


def _blocks(nodes: DataFrame, *kept: str) -> DataFrame:
    """Aligned blocks of ``nodes`` (``tree, at, height, digest``), with all ``levels`` of digests above them."""
    block = F.floor(F.col("at") / BLOCK_NODES).alias("block")
    rows = nodes.groupBy("tree", "height", block).agg(F.sort_array(F.collect_list(F.struct("at", "digest", *kept))).alias("nodes"))
    steps = F.slice(F.array(*map(F.lit, range(BLOCK_LEVELS))), 1, F.least("height", F.lit(BLOCK_LEVELS)))
    levels = F.aggregate(steps, F.array(F.transform("nodes", lambda x: x["digest"])),
                         lambda levels, _: F.array_append(levels, _parents(F.element_at(levels, -1))))
    return saved(rows.withColumn("levels", levels), "manifest_blocks")


def _top(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("digest", F.element_at(F.element_at("levels", -1), 1)).drop("nodes", "levels")


def _tiers(nodes: DataFrame, *kept: str) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of these blocks' top nodes, and so on up to the root of each tree."""
    tiers = [_blocks(nodes, *kept)]
    while True:
        open_ends = _top(tiers[-1]).where(F.col("height") > BLOCK_LEVELS)
        if open_ends.isEmpty():
            return tiers
        tiers.append(_blocks(open_ends.select("tree", F.col("block").alias("at"), F.col("height") - BLOCK_LEVELS, "digest")
                             .toDF("tree", "at", "height", "digest")))


def _roots(tiers: list[DataFrame]) -> DataFrame:
    tops = [_top(tier).where(F.col("height") <= BLOCK_LEVELS).select("tree", "digest") for tier in tiers]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    return roots


def _siblings(levels: Column, place: Column) -> Column:
    """What stands left and right of each ancestor-or-self of a node below its block's top."""
    def beside(level: Column, height: Column) -> Column:
        index = F.floor(place / F.pow(F.lit(ARITY), height)).cast("int")
        left = index % ARITY
        return F.struct(F.array_join(F.slice(level, index - left + 1, left), "").alias("left"),
                        F.array_join(F.slice(level, index + 2, ARITY - 1 - left), "").alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _with_siblings(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the lowest tier with their ``siblings`` up to the top.

    ``above`` holds the siblings of each tree's root, and columns that all nodes of the tree get.
    """
    nodes = None
    shared = [c for c in above.columns if c not in ("tree", "siblings")]
    for tier in reversed(tiers):
        upper = tier.where(F.col("height") <= BLOCK_LEVELS).select("tree", "block").join(above, "tree")
        if nodes is not None:
            upper = upper.unionByName(nodes.select("tree", F.col("node.at").alias("block"), "siblings", *shared))
        rows = tier.join(upper.withColumnRenamed("siblings", "further"), ["tree", "block"])
        placed = F.transform("nodes", lambda node, place: F.struct(
            node.alias("node"), F.concat(_siblings(F.col("levels"), place), "further").alias("siblings")))
        nodes = rows.select("tree", *shared, F.inline(placed))
    return nodes


def versioned_manifest(leaves: DataFrame) -> DataFrame:
    """Per leaf: the ``subroot`` of its source, the ``root``, its ``siblings`` and its ``version``.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (a digest) and ``changed``: the
    digest of the leaf after a change, null if there was none.  ``siblings``
    holds, from the leaf to the root, the digests left and right of the path, as
    joined text.  ``version`` holds the nodes that the changed leaf's version does
    not share: the leaf and its copied ancestors, the new root last.  For an
    unchanged leaf it is the original path, computed anew.

    Null sources and ids come first.  Rows that repeat an id are leaves of their
    own, in the order of their digests.  An empty table has no rows.
    """
    # The prefix keeps null apart from all names, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    rows = saved(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "changed"), "manifest_leaves")
    sources = _tiers(_numbered(rows, "doc_id", "digest", "changed"), "doc_id", "changed")
    subroots = _roots(sources).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    corpus = _tiers(_numbered(subroots, "name"), "name")
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = _roots(corpus).select("tree", nothing.alias("siblings"), F.col("digest").alias("root"))
    above = _with_siblings(corpus, root).select(
        F.col("node.name").alias("tree"), "siblings", F.col("node.digest").alias("subroot"), "root")
    found = _with_siblings(sources, above)
    version = F.aggregate("siblings", F.array(F.coalesce("node.changed", "node.digest")),
                          lambda path, beside: F.array_append(path, digest(beside["left"], F.element_at(path, -1), beside["right"])))
    return found.select("node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", "siblings", version.alias("version"))
