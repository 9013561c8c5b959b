"""Trie of conversation prefixes: which turns conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.llm.common import stage

#: Turns that one row of a path holds; longer conversations are cut into several rows.
PART = 256
#: Turns a task keeps in its trie before it hands the nodes on.
HELD = 500_000

NODE = "a long, b long, above_a long, above_b long, depth long, bytes long, n long, low long"


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge of the compacted trie and the node at its end: the prefixes of start + 1 to end turns."""

    __slots__ = ("above", "start", "keys", "sizes", "parent", "n", "low")

    def __init__(self, above, start, keys, sizes, parent):
        self.above, self.start, self.keys, self.sizes, self.parent = above, start, keys, sizes, parent
        self.n, self.low = 0, None

    @property
    def end(self) -> int:
        return self.start + len(self.keys)

    def handle(self):
        return self.keys[fattest(self.start, self.end) - self.start - 1]

    def count(self, n: int, low: int) -> None:
        self.n += n
        self.low = low if self.low is None else min(self.low, low)


class ZFastTrie:
    """A compacted trie whose nodes are hashed at the two-fattest depth of their edge.

    A path is a list of keys, one for each prefix, so equal keys mean equal prefixes.
    The node where a path leaves the trie is found with as many lookups as its length has bits.
    """

    def __init__(self):
        self.handles, self.edges, self.nodes, self.held = {}, {}, [], 0

    def _add(self, node: Node) -> Node:
        self.handles[node.handle()] = self.edges[node.keys[0]] = node
        self.nodes.append(node)
        return node

    def exit_node(self, start: int, keys: list) -> Node | None:
        """Last node whose handle lies on the path, by fat binary search."""
        low, high, found = start, start + len(keys), None
        while low < high:
            depth = fattest(low, high)
            node = self.handles.get(keys[depth - start - 1])
            if node is None:
                high = depth - 1
            else:
                found, low = node, node.end
        return found

    def insert(self, above, start: int, keys: list, sizes: list, conv: int) -> None:
        """Add the path of conversation ``conv``, whose first ``start`` turns are the prefix ``above``."""
        end, node = start + len(keys), self.exit_node(start, keys)
        if node is None or (node.end < end and node.keys[-1] == keys[node.end - start - 1]):
            at = start if node is None else node.end
            below = self.edges.get(keys[at - start])
            if below is None:
                self._leaf(above, start, keys, sizes, at, node, conv)
                return
            node = below
        reach = min(node.end, end)
        shared = node.start + bisect_left(range(node.start + 1, reach + 1), True, key=lambda d: node.keys[
            d - node.start - 1] != keys[d - start - 1])
        if shared < node.end:
            node = self._split(node, shared)
        if shared == end:
            node.count(1, conv)
        else:
            self._leaf(above, start, keys, sizes, shared, node, conv)

    def _leaf(self, above, start, keys, sizes, at, parent, conv) -> None:
        cut = at - start
        self._add(Node(keys[cut - 1] if cut else above, at, keys[cut:], sizes[cut:], parent)).count(1, conv)
        self.held += len(keys) - cut

    def _split(self, node: Node, depth: int) -> Node:
        """Cut the edge of ``node`` at ``depth`` and return the new upper node."""
        cut = depth - node.start
        del self.handles[node.handle()]
        upper = Node(node.above, node.start, node.keys[:cut], node.sizes[:cut], node.parent)
        node.above, node.start, node.parent = node.keys[cut - 1], depth, upper
        node.keys, node.sizes = node.keys[cut:], node.sizes[cut:]
        self.handles[node.handle()] = self.edges[node.keys[0]] = node
        return self._add(upper)

    def prefixes(self) -> pd.DataFrame:
        """Expand the edges: one row for each prefix, with its conversations and the smallest of them."""
        rows = []
        for node in sorted(self.nodes, key=lambda x: -x.end):  # children before their parents
            if node.parent is not None:
                node.parent.count(node.n, node.low)
            above = node.above
            for depth, (key, size) in enumerate(zip(node.keys, node.sizes), node.start + 1):
                rows.append((*key, *above, depth, size, node.n, node.low))
                above = key
        return pd.DataFrame(rows, columns=[c.split()[0] for c in NODE.split(", ")])


def _local_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trie = ZFastTrie()
    for batch in batches:
        for conv, above, start, a, b, sizes in batch.itertuples(index=False, name=None):
            trie.insert((above["a"], above["b"]), start, list(zip(a.tolist(), b.tolist())), sizes.tolist(), conv)
            if trie.held > HELD:
                yield trie.prefixes()
                trie = ZFastTrie()
    if trie.nodes:
        yield trie.prefixes()


def _join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by prefix and conversation: the ids of each prefix as text, one row for each batch."""
    for batch in batches:
        ids = batch["conv_id"].astype(str).groupby([batch["a"], batch["b"]], sort=False)
        first = batch.groupby(["a", "b"], sort=False)["conv_id"].first()
        yield first.rename("first").reset_index().assign(ids=ids.agg(",".join).to_numpy())


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the comma-joined ids of each prefix, fed piece by piece."""
    key = digest = None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if key == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, digest.hexdigest()))
            key, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix that conversations share, one row each, with the root first in the tree.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, nulls first, then by role and text; a null
    role or text is empty; a repeated row is a turn of its own. Rows without ``conv_id``
    belong to no conversation. ``conversations`` may list ids that have no turns. No
    conversation gives no rows.

    A node of depth d stands for the first d turns of its ``n_convs`` conversations;
    ``conv_id`` is the smallest of them and ``parent_conv_id`` that of its parent.
    ``n_children`` counts its children, ``n_leaves`` the childless nodes of its subtree,
    itself included. ``saved_tokens`` adds up the bytes that the subtree's conversations
    need not repeat: each node's last text once for every conversation beyond the first.
    ``ends_sha256`` digests the ids of the conversations that end at the node.

    Each task inserts its conversations into a z-fast trie, so turns that many of them
    share leave it as one row; equal prefixes of different tasks are then added up.
    Prefixes are named by two 64-bit hashes. Texts are read once and not kept.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = (turns.where("conv_id is not null")
             .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("depth", F.row_number().over(order).cast("long"))
             .withColumn("a", F.bit_xor(F.xxhash64("depth", "role", "text")).over(running))
             .withColumn("b", F.bit_xor(F.xxhash64("text", "depth", "role")).over(running))
             .select("conv_id", "depth", "a", "b", F.octet_length("text").cast("long").alias("bytes"),
                     F.struct(F.lag("a", 1, 0).over(order).alias("a"), F.lag("b", 1, 0).over(order).alias("b")).alias("above"),
                     F.lead("depth").over(order).isNull().alias("last")))
    paths = stage(steps.groupBy("conv_id", F.floor((F.col("depth") - 1) / PART).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "bytes"))).alias("steps"),
        F.min_by("above", "depth").alias("above"), F.max("last").alias("last")), "conversation_paths")

    merged = paths.select("conv_id", "above", (F.col("steps")[0]["depth"] - 1).alias("start"), "steps.a", "steps.b", "steps.bytes") \
        .mapInPandas(_local_tries, NODE).groupBy("a", "b").agg(
        *[F.first(c).alias(c) for c in ("above_a", "above_b", "depth", "bytes")], F.sum("n").alias("n"), F.min("low").alias("low"))
    ids = (paths if conversations is None else conversations.where("conv_id is not null")).select(
        F.col("conv_id").cast("long").alias("conv_id")).distinct()
    none = F.lit(None).cast("long")
    root = ids.agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low")).where("n > 0").select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), none.alias("above_a"), none.alias("above_b"),
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"), "n", "low")
    merged = stage(merged.unionByName(root), "conversation_prefixes")
    children = merged.where("depth > 0").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stage(merged.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "conversation_nodes")

    # A node belongs to its smallest conversation. Summed from the end of that conversation's
    # path, what it owns is its share in the subtree of every prefix on the path.
    owned = nodes.select(F.col("low").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n") - 1) * F.col("bytes")).alias("saved"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    shares = (paths.select("conv_id", F.inline("steps")).drop("bytes").join(owned, ["conv_id", "depth"], "left")
              .select("a", "b", "depth", *[F.sum(F.coalesce(c, F.lit(0))).over(upwards).alias(c) for c in ("leaf", "saved")])
              .where("leaf > 0 or saved > 0"))
    whole = shares.where("depth = 1").select(F.lit(0).alias("a"), F.lit(0).alias("b"), "leaf", "saved")
    sums = shares.drop("depth").unionByName(whole).groupBy("a", "b").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))

    ends = paths.where("last").select(F.element_at("steps", -1)["a"].alias("a"), F.element_at("steps", -1)["b"].alias("b"), "conv_id")
    silent = ids.join(paths.select("conv_id"), "conv_id", "left_anti").select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id")
    digests = (ends.unionByName(silent).repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
               .mapInPandas(_join_ids, "a long, b long, first long, ids string")
               .repartition("a", "b").sortWithinPartitions("a", "b", "first")
               .mapInPandas(_digest_ids, "a long, b long, ends_sha256 string"))
    parents = nodes.where("n_children > 0").select(
        F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("low").alias("parent_conv_id"))
    return (nodes.join(sums, ["a", "b"], "left").join(digests, ["a", "b"], "left").join(parents, ["above_a", "above_b"], "left")
            .select(F.col("low").alias("conv_id"), "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children",
                    F.coalesce("leaf", (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                    F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


ship_by_value(__name__)
