"""The prefix trie of conversations: who shares which first turns.

Two conversations that begin with the same turns share the nodes of these
turns, as a language model's server shares their cached prefix. A node stands
for one sequence of first turns and is known by its digest.

What holds for a whole subtree is added up in tasks, each over whole
conversations: their nodes get slots of flat arrays, and levels add their
totals to the slots of their parents, the deepest first. A conversation counts
only nodes that it is the smallest member of, so that the totals of all tasks
add up to those of the trie, and copies of a conversation need no work.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ids import dense_positions
from ..workspace import new_run_dir
from . import textblocks as tb

NODE = ["depth", "p0", "p1"]


@dataclass(frozen=True)
class Trie:
    """``nodes`` has a row for each node: its key ``depth, p0, p1``; ``conv_id``,
    its smallest member; ``parent_conv_id``; ``n_convs``, members; ``n_bytes`` of
    its last text; ``n_children``; and over its subtree, itself included,
    ``n_leaves`` and ``saved_bytes``, what members after the first repeat.
    ``ends`` has each conversation with the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


class SlotTable:
    """Slots ``0 .. n - 1`` for the ``n`` different ones of some 128-bit keys.

    A minimal perfect hash by levels: each key asks for a place, of all that
    want one the last gets it, and the others try on the next level. The key
    stored with a slot tells whether it is the one looked for.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.slots = np.empty(len(low), np.int64)
        self.keys = [np.zeros(0, np.uint64)] * 2
        waiting, level = np.arange(len(low)), 0
        while len(waiting):
            level += 1
            place = tb.mix(low[waiting] + tb.mix(high[waiting] + np.uint64(level))) % np.uint64(len(waiting) + len(waiting) // 4 + 1)
            owner = np.full(len(waiting) + len(waiting) // 4 + 1, -1)
            owner[place] = waiting
            taken = owner >= 0
            number = np.cumsum(taken) - 1 + len(self)
            mine = owner[place]
            same = (low[mine] == low[waiting]) & (high[mine] == high[waiting])
            self.slots[waiting[same]] = number[place[same]]
            self.keys = [np.concatenate((known, key[owner[taken]])) for known, key in zip(self.keys, (low, high))]
            waiting = waiting[~same]

    def __len__(self) -> int:
        return len(self.keys[0])


def subtree_totals(table: SlotTable, depth: np.ndarray, parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` of rows, summed for each slot over its subtree.

    ``parent`` is the row of a row's parent, or -1 where its sum ends.
    """
    total = np.zeros((len(table), values.shape[1]), np.int64)
    np.add.at(total, table.slots, values)
    level, above = np.zeros(len(table), np.int64), np.full(len(table), -1)
    level[table.slots] = depth
    below = parent >= 0
    above[table.slots[below]] = table.slots[parent[below]]
    order = np.argsort(-level, kind="stable")
    for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        nodes = nodes[above[nodes] >= 0]
        np.add.at(total, above[nodes], total[nodes])
    return total


def _whole_stretches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``conv_id, stretch``, none of these cut in two."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rest = pa.concat_tables([t for t in (rest, pa.Table.from_batches([batch])) if t is not None])
            if len(rest) < rows:
                continue
        if rest is None or not len(rest):
            continue
        rest = rest.combine_chunks()
        conv, stretch = rest["conv_id"].to_numpy(), rest["stretch"].to_numpy()
        cuts = np.flatnonzero((conv[1:] != conv[:-1]) | (stretch[1:] != stretch[:-1])) + 1
        end = len(rest) if batch is None else cuts[-1] if len(cuts) else 0
        if end:
            yield rest.slice(0, end)
            rest = rest.slice(end)


def _written(table: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _paths(turns: DataFrame, conversations: DataFrame, stretch: int) -> DataFrame:
    """A row for each conversation and depth, with the digest of its first ``depth`` turns."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digests = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("m0"), F.xxhash64(F.lit(1), role, text).alias("m1"),
                           F.octet_length(text).cast("long").alias("n_bytes"))
    placed = _written(dense_positions(digests, ["conv_id", "turn", "m0", "m1"], "at"), "turns")
    lengths = placed.groupBy("conv_id").agg(F.min("at").alias("first"), F.count("*").alias("length"))
    depth = F.col("at") - F.col("first") + 1
    steps = (placed.join(lengths, "conv_id").withColumn("depth", depth).withColumn("stretch", F.floor(F.col("depth") / stretch))
                   .select("conv_id", "stretch", "depth", "length", "n_bytes",
                           F.xxhash64("m0", "depth").alias("g0"), F.xxhash64("m1", "depth").alias("g1")))
    # a long conversation is dealt into stretches, each of which starts from the digest of those before
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (steps.filter(F.col("length") >= stretch).groupBy("conv_id", "stretch").agg(F.bit_xor("g0").alias("g0"), F.bit_xor("g1").alias("g1"))
                   .select("conv_id", "stretch", *(F.bit_xor(g).over(earlier).alias(b) for g, b in (("g0", "b0"), ("g1", "b1")))))
    known = (steps.withColumns({g: F.bit_xor(g).over(so_far) for g in ("g0", "g1")}).join(before, ["conv_id", "stretch"], "left")
                  .select("conv_id", "stretch", "depth", "length", "n_bytes",
                          *(F.col(g).bitwiseXOR(F.coalesce(b, F.lit(0))).alias(p) for g, b, p in (("g0", "b0", "p0"), ("g1", "b1", "p1")))))
    zero = F.lit(0).cast("long")
    roots = (conversations.select("conv_id").union(turns.select("conv_id")).filter("conv_id is not null").distinct()
                          .join(lengths, "conv_id", "left")
                          .select("conv_id", zero.alias("stretch"), zero.alias("depth"), F.coalesce("length", zero).alias("length"),
                                  zero.alias("n_bytes"), zero.alias("p0"), zero.alias("p1")))
    return _written(known.unionByName(roots), "conversation_paths")


def _totals(paths: DataFrame, nodes: DataFrame, rows: int) -> DataFrame:
    """``n_children, n_leaves, saved_bytes`` of every node, from the conversations that stand for nodes."""
    mine = nodes.select("conv_id", "depth", (F.col("longest") == F.col("depth")).cast("long").alias("leaf"),
                        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), F.lit(1).cast("long").alias("own"))
    values = ["own", "leaf", "saved"]
    steps = (paths.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").join(mine, ["conv_id", "depth"], "left")
                  .select("conv_id", "stretch", *NODE, "length", *(F.coalesce(v, F.lit(0)).alias(v) for v in values)))
    # the last row of a stretch also stands for all that follow
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy("conv_id").orderBy("stretch")
    sums = (steps.filter(F.col("length") > 0).groupBy("conv_id", "stretch")
                 .agg(F.max("depth").alias("depth"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"),
                      F.min_by("own", "depth").alias("own")))
    carried = (sums.select("conv_id", "depth", F.sum("leaf").over(later).alias("more_leaf"), F.sum("saved").over(later).alias("more_saved"),
                           F.lead("own").over(following).alias("child"))
                   .filter("child is not null"))
    steps = (steps.join(carried, ["conv_id", "depth"], "left")
                  .select("conv_id", "stretch", *NODE, "own", (F.col("leaf") + F.coalesce("more_leaf", F.lit(0))).alias("leaf"),
                          (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"), F.coalesce("child", F.lit(0)).alias("child"))
                  .repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "depth"))

    def add(batches):
        for table in _whole_stretches(batches, rows):
            conv, stretch, depth = (table[c].to_numpy() for c in ("conv_id", "stretch", "depth"))
            p0, p1 = (table[c].to_numpy().view(np.uint64) for c in ("p0", "p1"))
            slots = SlotTable(p0, p1)
            goes_on = np.concatenate(([False], (conv[1:] == conv[:-1]) & (stretch[1:] == stretch[:-1])))
            parent = np.where(goes_on, np.arange(len(conv)) - 1, -1)
            total = subtree_totals(slots, depth, parent, np.stack([table[c].to_numpy() for c in ("leaf", "saved")], axis=1))
            children = np.zeros(len(slots), np.int64)
            np.add.at(children, slots.slots[parent[goes_on]], table["own"].to_numpy()[goes_on])
            np.add.at(children, slots.slots, table["child"].to_numpy())
            level = np.zeros(len(slots), np.int64)
            level[slots.slots] = depth
            yield pa.RecordBatch.from_arrays(
                [pa.array(a) for a in (level, *(key.view(np.int64) for key in slots.keys), children, total[:, 0].copy(), total[:, 1].copy())],
                [*NODE, "n_children", "n_leaves", "saved_bytes"])

    sums = ["n_children", "n_leaves", "saved_bytes"]
    return (steps.mapInArrow(add, ", ".join(f"{c} long" for c in [*NODE, *sums]))
                 .groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in sums)))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = 4096, rows: int = 1 << 17) -> Trie:
    """The trie of ``turns`` with ``conv_id, turn, role, text``.

    Turns follow each other by ``turn``, null first; equal numbers by a digest
    of role and text. A null role or text reads as empty, and repeated rows
    are turns of their own. ``conversations`` may name more ``conv_id``; those
    without turns end at the root, the node of depth 0. Rows without a
    ``conv_id`` belong to no conversation. Without conversations there are no
    nodes. ``conv_id`` and ``turn`` are whole numbers.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    paths = _paths(turns, turns if conversations is None else conversations, stretch)
    nodes = _written(paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
                                              F.max("length").alias("longest")), "trie_nodes")
    # a node's parent lies one step back on the path of its smallest member
    step_back = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("p0").alias("q0"), F.col("p1").alias("q1"))
    of_parent = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p0").alias("q0"), F.col("p1").alias("q1"), F.col("conv_id").alias("parent_conv_id"))
    linked = (nodes.join(step_back, ["conv_id", "depth"], "left").join(of_parent, ["depth", "q0", "q1"], "left")
                   .join(_totals(paths, nodes, rows), NODE)
                   .select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_bytes", "n_children", "n_leaves", "saved_bytes"))
    return Trie(linked, paths.filter("depth = length").select(*NODE, "conv_id"))
