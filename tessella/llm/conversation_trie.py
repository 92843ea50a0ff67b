"""The prefix trie of conversations, with totals over every subtree.

A node stands for the first turns (role and text) that some conversations share; its depth is their number.  The root
has no turns and every conversation.  Nodes are named by a chained 128-bit digest of their turns.

Subtree totals come from a parallel contraction of the tree.  Each round rakes the leaves, whose totals are final, into
their parents, and compresses chains: of neighbouring nodes with one child, those go whose depth has a certain bit, and
the child below takes over the way up with what the node had to add.  The bit changes every round, so a chain halves.
Afterwards the compressed nodes come back in reverse order, each with the total of the child that replaced it.  Rounds
grow with the logarithm of the depth, however many conversations there are.

Turns are ordered by turn (null first), then role, then a digest of role and text.  A null role or text counts as empty;
null conversation ids form a conversation.  Identical rows are turns of their own.  Columns besides the four named ones
are ignored.  Without conversations there are no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import land, map_batches

ROOT = bytes(16)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the node that each turn leads to; rows come sorted by conversation and turn."""
    current, node, depth = object(), ROOT, 0
    for batch in batches:
        nodes, parents, depths = [], [], []
        for conv, digest in zip(batch.column("conv_id").to_pylist(), batch.column("digest").to_pylist(), strict=True):
            if conv != current:
                current, node, depth = conv, ROOT, 0
            parents.append(node)
            node, depth = blake2b(node + digest, digest_size=16).digest(), depth + 1
            nodes.append(node)
            depths.append(depth)
        yield pa.record_batch([batch.column("conv_id"), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
                               pa.array(parents, pa.binary()), batch.column("chars")],
                              names=["conv_id", "depth", "node", "parent", "chars"])


def prefix_members(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, node, parent, chars) for every prefix of every conversation, written to the work area.

    ``conversations`` names, in conv_id, conversations that count even if they have no turn.  ``chars`` is the length
    of the prefix's last text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", "turn", role.alias("role"), digest.alias("digest"),
                        F.length(text).cast("bigint").alias("chars"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    chained = map_batches(
        rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest"), _chain,
        f"conv_id {kind}, depth bigint, node binary, parent binary, chars bigint")
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id"))
    roots = everyone.distinct().select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("node"),
                                       F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("chars"))
    return land(chained.union(roots), "prefix-members")


def last_nodes(members: DataFrame) -> DataFrame:
    """(conv_id, node): where each conversation ends."""
    return members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, ``values``): the sum of each bigint column over every node and all nodes below it.

    ``nodes`` has node, parent (null at a root), depth and the columns.  Sums that exceed 64 bits are an error.
    """
    ups = [f"up_{v}" for v in values]
    live = nodes.select("node", "parent", "depth", *values, *(F.lit(0).cast("bigint").alias(u) for u in ups))
    levels = max(1, (nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    finished, compressed, round_ = [], [], 0
    while True:
        below = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("kids"), F.min("node").alias("kid"))
        bit = F.shiftright("depth", round_ % levels).bitwiseAND(F.lit(1)) == 1
        state = land(live.join(below, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0))).withColumn(
            "odd", (F.col("kids") == 1) & F.col("parent").isNotNull() & bit), "trie-round")
        leaves = state.where("kids = 0")
        finished.append(leaves.select("node", *values))
        if state.where("kids > 0").isEmpty():
            break
        # a node goes if its only child stays: neither a leaf, which is raked now, nor one that goes itself
        child = state.where("kids > 0 and not odd").select(F.col("node").alias("kid"), *(F.col(u).alias(f"kid_{u}") for u in ups))
        gone = land(state.where("odd").join(child, "kid").select(
            "node", "kid", F.col("parent").alias("above"),
            *((F.col(v) + F.col(f"kid_up_{v}")).alias(f"add_{v}") for v in values),
            *((F.col(v) + F.col(f"kid_up_{v}") + F.col(f"up_{v}")).alias(f"way_{v}") for v in values)), "trie-chains")
        compressed.append(gone.select("node", "kid", *(f"add_{v}" for v in values)))
        raked = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.col(v) + F.col(f"up_{v}")).alias(f"raked_{v}") for v in values))
        moved = gone.select(F.col("kid").alias("node"), "above", *(f"way_{v}" for v in values))
        live = (state.where("kids > 0").join(gone.select("node"), "node", "left_anti")
                .join(raked, "node", "left").join(moved, "node", "left")
                .select("node", F.coalesce("above", "parent").alias("parent"), "depth",
                        *((F.col(v) + F.coalesce(f"raked_{v}", F.lit(0))).alias(v) for v in values),
                        *(F.coalesce(f"way_{v}", f"up_{v}").alias(f"up_{v}") for v in values)))
        round_ += 1
    for gone in reversed(compressed):
        known = reduce(DataFrame.union, finished).withColumnRenamed("node", "kid")
        finished.append(land(gone.join(known, "kid").select(
            "node", *((F.col(f"add_{v}") + F.col(v)).alias(v) for v in values)), "trie-expanded"))
    return reduce(DataFrame.union, finished)


def prefix_trie(members: DataFrame) -> DataFrame:
    """One row per node: node, conv_id (least member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens.

    ``saved_tokens`` sums, over the subtree, the characters of a node's last text times its members but one: what
    storing every shared prefix once would save.
    """
    nodes = land(members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars")), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = land(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    own = nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtree_sums(own, ["n_leaves", "saved_tokens"]), "node").join(parents, "parent", "left")
            .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
