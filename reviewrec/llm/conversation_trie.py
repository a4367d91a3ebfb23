"""The tree of prefixes that conversations share, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns,
and each node stands for one distinct beginning.  It is named by the smallest
conversation that begins like that and by its depth.

Totals over subtrees must not take one pass per level, since conversations can
be long.  So the forest is decomposed at centroids: removing a node below
which just over half of a component lies leaves components of half the size at
most.  What lies below the centroid is added to all nodes from there up to the
component's top, and the same is done with what is left.  Large components are
split on the cluster, all at once in each round; those that fit into a task
are finished there.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import hot_keys_from_counts, split_join
from ..operators.ranking import index_in_order
from .common import stored
from .mixing import word_count

# Every so many conversations the first one lends its first turns to the others, so that beginnings are shared.
FAMILY = 20
MOST_SHARED = 3
# Nodes of a component that one task finishes, about.
TASK_NODES = 20_000
# Turns of a conversation whose running hashes are formed at a time.
BLOCK_TURNS = 1000

_TOP = ["top", "top_depth"]


def _numbered(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns with their position in the conversation, and conversations with their number of turns.

    Texts are reduced to two hashes and a word count first.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv"), "turn",
        F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), role, text).alias("two"), word_count(F.col("text")).alias("words"),
    )
    placed = index_in_order(turns, [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("one"), F.col("two")], "at").drop("turn")
    return placed, stored(placed.groupBy("conv").agg(F.min("at").alias("start"), F.count("*").alias("turns")))


def _rebuilt(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All turns after lending, with their depth from 1, and all conversations with their length."""
    placed, convs = _numbered(conversations)
    borrows = (F.crc32(F.col("conv").cast("string")) % (MOST_SHARED + 1)).alias("borrows")
    lenders = convs.filter(F.col("conv") % FAMILY == 0).select(F.col("conv").alias("lender"), F.col("turns").alias("lent"))
    convs = convs.select("conv", "start", "turns", borrows, (F.col("conv") - F.col("conv") % FAMILY).alias("lender")).join(lenders, "lender", "left")
    borrowed = F.least("borrows", F.coalesce("lent", F.lit(0)))
    convs = stored(convs.select(
        "conv", "start", "turns", "borrows", "lender", borrowed.alias("borrowed"),
        (borrowed + F.greatest(F.lit(0), F.col("turns") - F.col("borrows"))).alias("length"),
    ))
    hot = hot_keys_from_counts(convs, "conv", "turns")
    placed = split_join(placed, convs, "conv", "inner", hot).withColumn("position", F.col("at") - F.col("start"))
    own = placed.filter(F.col("position") >= F.col("borrows")).select(
        "conv", (F.col("position") - F.col("borrows") + F.col("borrowed") + 1).alias("depth"), "one", "two", "words", "length"
    )
    lent = placed.filter((F.col("conv") == F.col("lender")) & (F.col("position") < MOST_SHARED)).select("lender", "position", "one", "two", "words")
    taken = lent.join(convs.select("conv", "lender", "borrowed", "length"), "lender").filter(F.col("position") < F.col("borrowed")).select(
        "conv", (F.col("position") + 1).alias("depth"), "one", "two", "words", "length"
    )
    return own.unionByName(taken), convs.select("conv", "length")


def _beginnings(turns: DataFrame) -> DataFrame:
    """Replace the hashes of each turn by keys of the beginnings that end with it and just before it.

    A beginning's key is the exclusive or of the hashes of its turns and their
    depths, so it can be formed block by block.
    """
    turns = turns.withColumns({name: F.xxhash64("depth", name) for name in ("one", "two")}).withColumn("block", F.floor(F.col("depth") / BLOCK_TURNS))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.filter(F.col("length") >= BLOCK_TURNS).groupBy("conv", "block").agg(F.bit_xor("one").alias("a"), F.bit_xor("two").alias("b"))
    blocks = blocks.select("conv", "block", F.bit_xor("a").over(earlier).alias("a"), F.bit_xor("b").over(earlier).alias("b"))
    so_far = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumns({"run_one": F.bit_xor("one").over(so_far), "run_two": F.bit_xor("two").over(so_far)}).join(blocks, ["conv", "block"], "left")
    one = F.col("run_one").bitwiseXOR(F.coalesce("a", F.lit(0)))
    two = F.col("run_two").bitwiseXOR(F.coalesce("b", F.lit(0)))
    return turns.select(
        "conv", "depth", "words", "length", F.struct(one.alias("a"), two.alias("b"), "depth").alias("key"),
        F.struct(one.bitwiseXOR(F.col("one")).alias("a"), two.bitwiseXOR(F.col("two")).alias("b"), (F.col("depth") - 1).alias("depth")).alias("parent_key"),
    )


def _memberships(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """One row per conversation and node on its way: conv, depth, length, node and parent (their smallest members).

    The node's own figures stand on the row of its smallest member: n_convs, leaves (1 if it has no child) and saved.
    """
    turns = stored(_beginnings(turns))
    nodes = stored(turns.groupBy("key").agg(
        F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.first("words").alias("words"),
        (F.max("length") == F.max("depth")).cast("bigint").alias("leaves"), F.first("parent_key").alias("parent_key"),
    ))
    hot = stored(hot_keys_from_counts(nodes, "key", "n_convs"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("node").alias("parent"))
    nodes = split_join(nodes, parents, "parent_key", "left", hot.withColumnRenamed("key", "parent_key")).drop("parent_key")
    own = F.col("conv") == F.col("node")
    return split_join(turns.drop("words", "parent_key"), stored(nodes), "key", "inner", hot).select(
        "conv", "depth", "length", "node", "parent", "n_convs", own.alias("own"),
        F.when(own, F.col("leaves")).otherwise(0).alias("leaves"), F.when(own, (F.col("n_convs") - 1) * F.col("words")).otherwise(0).alias("saved"),
    )


def _split(members: DataFrame, task_nodes: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split components at centroids until each has at most ``task_nodes`` nodes.

    ``members`` has a row per conversation and node, with ``top`` and
    ``top_depth`` for the node's component and ``end`` for the conversation's
    last depth in it.  Returns the nodes that are left, with their component,
    and what the splits add to the nodes above each centroid.

    A node weighs as much as it has members.  What lies below it then follows
    from where its members end, without going through the tree.
    """
    left, added = [], []
    while True:
        weights = members.groupBy(*_TOP).agg(F.count("*").alias("weight"), F.count_if("own").alias("nodes"))
        # Each large component has over task_nodes nodes, which bounds their number.
        large = stored(weights.filter(F.col("nodes") > task_nodes).drop("nodes"))
        left.append(members.join(F.broadcast(large), _TOP, "left_anti").filter("own").select("node", "depth", "parent", "leaves", "saved", *_TOP))
        if large.isEmpty():
            break
        members = members.join(F.broadcast(large), _TOP)
        below = members.groupBy(*_TOP, "node", "depth").agg(F.sum(F.col("end") - F.col("depth") + 1).alias("below"), F.first("weight").alias("weight"))
        centroids = stored(
            below.filter(2 * F.col("below") > F.col("weight")).groupBy(*_TOP)
            .agg(F.min_by(F.struct(F.col("node").alias("centroid"), F.col("depth").alias("cut")), "below").alias("at")).select(*_TOP, "at.*")
        )
        members = members.drop("weight").join(F.broadcast(centroids), _TOP)
        # Conversations that pass the centroid, and the child that they take there.
        is_child = (F.col("depth") == F.col("cut") + 1) & (F.col("parent") == F.col("centroid"))
        passing = members.filter(is_child | ((F.col("depth") == F.col("cut")) & (F.col("node") == F.col("centroid")))).groupBy("conv", *_TOP).agg(
            F.max(F.when(is_child, F.col("node"))).alias("child"), F.lit(True).alias("passes")
        )
        members = stored(members.join(passing, ["conv", *_TOP], "left"))
        totals = members.filter("passes and depth >= cut").groupBy(*_TOP).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        path = members.filter("conv = centroid and depth <= cut").select("node", "depth", *_TOP)
        added.append(path.join(F.broadcast(totals), _TOP).select("node", "depth", "leaves", "saved"))
        under = F.coalesce("passes", F.lit(False)) & (F.col("depth") > F.col("cut"))
        members = members.filter("passes is null or depth != cut").select(
            "conv", "depth", "node", "parent", "own", "leaves", "saved",
            F.when(F.col("passes") & (F.col("depth") < F.col("cut")), F.col("cut") - 1).otherwise(F.col("end")).alias("end"),
            F.when(under, F.col("child")).otherwise(F.col("top")).alias("top"),
            F.when(under, F.col("cut") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        )
    rest = left[0]
    for more in left[1:]:
        rest = rest.unionByName(more)
    return rest, added


def subtree_totals(parents: list[int], values: list[int]) -> list[int]:
    """The sum of ``values`` over each node's subtree; ``parents`` holds -1 for tops and parents before children."""
    children: list[list[int]] = [[] for _ in parents]
    size = [1] * len(parents)
    for node in range(len(parents) - 1, -1, -1):
        if parents[node] >= 0:
            size[parents[node]] += size[node]
            children[parents[node]].append(node)
    totals, removed = [0] * len(parents), [False] * len(parents)

    def finish(top: int) -> int:
        """Decompose the component below ``top``; returns its sum."""
        whole = 0
        while not removed[top]:
            half, centroid = size[top] / 2, top
            while (heavy := next((c for c in children[centroid] if size[c] > half and not removed[c]), None)) is not None:
                centroid = heavy
            removed[centroid] = True
            found = values[centroid] + sum(finish(child) for child in children[centroid] if not removed[child])
            whole += found
            node, cut = centroid, size[centroid]
            totals[node] += found
            while node != top:
                node = parents[node]
                totals[node] += found
                size[node] -= cut
        return whole

    for node, parent in enumerate(parents):
        if parent < 0:
            finish(node)
    return totals


def _finish(table: pa.Table) -> pa.Table:
    """Totals over the subtrees of whole components."""
    table = table.combine_chunks().sort_by([("depth", "ascending"), ("node", "ascending")])
    names = list(zip(table["node"].to_pylist(), table["depth"].to_pylist()))
    at = {name: i for i, name in enumerate(names)}
    parents = [at.get((parent, depth - 1), -1) for parent, (_, depth) in zip(table["parent"].to_pylist(), names)]
    sums = {name: pa.array(subtree_totals(parents, table[name].to_pylist()), pa.int64()) for name in ("leaves", "saved")}
    return pa.table({"node": table["node"], "depth": table["depth"], **sums})


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order.

    The ids are hashed as they stream by, so a node where very many end takes no memory.
    """

    def run(batches):
        last, state, done = None, None, []
        for batch in batches:
            for node, depth, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if (node, depth) == last:
                    state.update(b",%d" % conv)
                    continue
                if last:
                    done.append((*last, state.hexdigest()))
                last, state = (node, depth), hashlib.sha256(b"%d" % conv)
            yield _rows(done)
            done = []
        if last:
            yield _rows([(*last, state.hexdigest())])

    def _rows(rows):
        node, depth, ends = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(depth, pa.int64()), pa.array(ends, pa.string())], ["node", "depth", "ends"])

    order = ["node", "depth", "conv"]
    return ends.select(*order).repartition("node", "depth").sortWithinPartitions(*order).mapInArrow(run, "node bigint, depth bigint, ends string")


def conversation_trie(conversations: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """The tree of beginnings that conversations (conv_id, turn, role, text) share.

    Turns are ordered by ``turn``, null first, and then in an order that their
    content fixes; null roles and texts are empty.  The conversations are first
    rebuilt so that they share beginnings: each takes its first turns, up to
    three by its id, from the first of its twenty neighbours in place of its own.

    Returns one row per distinct beginning, that of no turns included: conv_id
    (the smallest conversation with it), depth (its turns), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes below it, itself included),
    saved_tokens (words that need no second pass when the turns below it are
    processed once for all conversations), and ends_sha256 (of the ids of the
    conversations that consist of it, joined by commas).

    Rows without a conv_id belong to no conversation; repeated rows are repeated
    turns.  An empty table has no nodes.
    """
    turns, convs = _rebuilt(conversations)
    members = stored(_memberships(turns, convs))
    hot = hot_keys_from_counts(convs, "conv", "length")
    first = members.filter("depth = 1").select("conv", F.col("node").alias("top"))
    components = split_join(members.drop("n_convs"), first, "conv", "inner", hot).withColumn("top_depth", F.lit(1).cast("bigint")).withColumnRenamed("length", "end")
    rest, added = _split(components, task_nodes)

    root = convs.agg(F.min("conv").alias("node"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    whole = members.agg(F.count_if("own").alias("nodes"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).first()
    tasks = math.ceil(max(1, whole["nodes"]) / task_nodes)
    totals = rest.groupBy(F.pmod(F.xxhash64(*_TOP), F.lit(tasks))).applyInArrow(_finish, "node bigint, depth bigint, leaves bigint, saved bigint")
    for more in added:
        totals = totals.unionByName(more)

    # Everything known about a node, from different tables, meets in one aggregation.
    own = members.filter("own")
    root_id = root.select("node").scalar()
    parent = F.when(F.col("depth") == 1, root_id).otherwise(F.col("parent"))
    ends = members.filter("depth = length").select("node", "depth", "conv").unionByName(
        convs.filter("length = 0").select(root_id.alias("node"), F.lit(0).cast("bigint").alias("depth"), "conv")
    )
    at_root = root.select("node", F.lit(0).cast("bigint").alias("depth"), "n_convs",
                          F.lit(whole["leaves"] if whole["nodes"] else 1).alias("leaves"), F.lit(whole["saved"] or 0).alias("saved"))
    facts = own.select("node", "depth", parent.alias("parent"), "n_convs")
    for more in (own.select(parent.alias("node"), F.col("depth") - 1, F.lit(1).alias("children")).toDF("node", "depth", "children"), totals, _hashed_ends(ends), at_root):
        facts = facts.unionByName(more, allowMissingColumns=True)
    total = {name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint") for name in ("n_convs", "children", "leaves", "saved")}
    return facts.groupBy(F.col("node").alias("conv_id"), "depth").agg(
        F.max("parent").alias("parent_conv_id"), total["n_convs"].alias("n_convs"), total["children"].alias("n_children"),
        total["leaves"].alias("n_leaves"), total["saved"].alias("saved_tokens"),
        F.coalesce(F.max("ends"), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
