"""Mixing sources to target weights.

Documents are dealt into blocks of their source by hash. A splitting tree
decides how many blocks of each source go to each output shard: at every
node a multivariate hypergeometric draw divides the exact quotas between two
halves of the shards, which is what shuffling all blocks would give. Each
shard then takes its own stretch of the source's permuted blocks, and its
documents are shuffled locally.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import new_run_dir
from . import textblocks as tb

#: Words in one block of a source, and in one output shard, on average.
BLOCK_WORDS = 100_000
SHARD_WORDS = 2_000_000
#: No document is taken more often than this.
MOST_REPEATS = 3


@dataclass
class Share:
    """What the mix takes of one source: ``passes`` times everything, then the
    blocks before ``blocks_taken`` in permuted order, and of that block the
    documents whose places are in ``picked``."""

    size: int
    target: float
    blocks: int
    passes: int
    blocks_taken: int = 0
    picked: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    shard_ends: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def target_words(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Each source's share of all words by weight, at most ``MOST_REPEATS``
    times its size; what is above that goes to the others by weight."""
    targets = {s: 0.0 for s in sizes}
    open_, left = {s for s in sizes if weights[s] > 0}, float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > MOST_REPEATS * sizes[s]}
        for s in full or open_:
            targets[s] = float(MOST_REPEATS * sizes[s]) if full else unit * weights[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    mine = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate((split_quotas(mine, left, rng), split_quotas(quotas - mine, shards - left, rng)))


def _permuted(block: np.ndarray, blocks: int, turn: int) -> np.ndarray:
    """Place of each block in the order of a pass."""
    step = next(s for s in range(int(blocks * 0.618) + turn + 1, 3 * blocks + turn + 3) if np.gcd(s, blocks) == 1)
    return (block * step + turn * 7919) % blocks


def _orders(batch: pa.RecordBatch, texts: tb.Texts) -> np.ndarray:
    """A fixed pseudo-random number below 2**62 for every row, from its id and text."""
    prefix = tb.prefix_hashes(texts.data)
    of_text = tb.substring_hashes(prefix, texts.offsets[:-1], texts.offsets[1:])
    ids = tb.texts_of(batch.column("doc_id").cast(pa.string()))
    of_id = tb.substring_hashes(tb.prefix_hashes(ids.data), ids.offsets[:-1], ids.offsets[1:])
    return (tb.mix(of_text ^ tb.mix(of_id)) >> np.uint64(2)).astype(np.int64)


def pick_documents(places: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Places of documents that add up to about ``wanted`` words: each in turn if
    it still fits, then the shortest other one if that comes nearer."""
    picked, left = [], wanted
    for place, size in zip(places, sizes):
        if size <= left:
            picked.append(place)
            left -= size
    others = ~np.isin(places, picked)
    if others.any():
        shortest = np.flatnonzero(others)[np.argmin(sizes[others])]
        if sizes[shortest] < 2 * left:
            picked.append(places[shortest])
    return np.array(picked, np.int64)


def _measured(docs: DataFrame) -> DataFrame:
    """``(source, size, place)`` of every row."""
    def measure(batches):
        for batch, texts in tb.text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), pa.array(tb.find_words(texts).counts()), pa.array(_orders(batch, texts))],
                ["source", "size", "place"])

    path = new_run_dir(docs.sparkSession, "document_sizes")
    docs.select("doc_id", "text", F.col("source").cast("string").alias("source")) \
        .mapInArrow(measure, "source string, size long, place long").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def plan_mix(docs: DataFrame, weights=None, seed: int = 0) -> dict[str | None, Share]:
    """The share of every source. One record per source reaches the driver.

    ``weights`` maps the sorted source names to weights; by default they are
    1, 2, 3 and so on again in code-point order, a null source last.
    """
    rows = _measured(docs)
    sizes = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights(names) if weights else {s: 1 + i % 3 for i, s in enumerate(names)}
    targets = target_words(sizes, weights)
    shares = {}
    for s in names:
        passes = int(targets[s] / sizes[s] + 1e-9) if sizes[s] else 0
        shares[s] = Share(sizes[s], targets[s], max(1, -(-sizes[s] // BLOCK_WORDS)), passes)

    if not names:
        return shares

    # the last, partial pass over each source ends inside a block; of that block
    # (at most BLOCK_WORDS words on average) the driver picks the documents
    def placed(batches):
        for batch in batches:
            source, place = batch.column("source").to_pylist(), batch.column("place").to_numpy()
            blocks = np.array([shares[s].blocks for s in source], np.int64)
            turns = np.array([shares[s].passes for s in source], np.int64)
            rank = np.zeros(len(place), np.int64)
            for pair in set(zip(blocks.tolist(), turns.tolist())):
                mine = (blocks == pair[0]) & (turns == pair[1])
                rank[mine] = _permuted(place[mine] % pair[0], *pair)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rank)], ["source", "size", "place", "rank"])

    ranked = rows.mapInArrow(placed, "source string, size long, place long, rank long")
    wanted = docs.sparkSession.createDataFrame([(s, x.target - x.passes * x.size) for s, x in shares.items()],
                                               "source string, wanted double")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    sums = ranked.groupBy("source", "rank").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    sums = sums.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("size"))
    last = (sums.join(wanted, same(sums, wanted)).filter("before <= wanted and wanted < upto")
                .select(sums["source"], "rank", (F.col("wanted") - F.col("before")).alias("wanted"))).collect()
    for r in last:
        shares[r.source].blocks_taken = r["rank"]
    edge = docs.sparkSession.createDataFrame([(r.source, r["rank"], r.wanted) for r in last],
                                             "source string, rank long, wanted double")
    inside = (ranked.filter("size > 0").join(edge, same(ranked, edge) & (ranked["rank"] == edge["rank"]))
                    .groupBy(ranked["source"], "place").agg(F.sum("size").alias("size")).toPandas())
    for r in last:
        mine = inside[inside["source"].isna() if r.source is None else inside["source"] == r.source].sort_values("place")
        shares[r.source].picked = pick_documents(mine["place"].to_numpy(), mine["size"].to_numpy(), r.wanted)

    quotas = np.array([x.passes * x.blocks + x.blocks_taken + 1 for x in shares.values()], np.int64)
    shards = max(1, -(-sum(sizes.values()) // SHARD_WORDS))
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0)
    for column, share in enumerate(shares.values()):
        share.shard_ends = ends[:, column]
    return shares


def _takes(share: Share, place: np.ndarray):
    """``(rows, shard)`` for each pass over the rows of one source."""
    block = place % share.blocks
    for turn in range(share.passes + 1):
        rank = _permuted(block, share.blocks, turn)
        rows = np.arange(len(place))
        if turn == share.passes:
            rows = np.flatnonzero((rank < share.blocks_taken) | (rank == share.blocks_taken) & np.isin(place, share.picked))
        yield rows, np.searchsorted(share.shard_ends, turn * share.blocks + rank[rows], side="right")


def _by_source(batch: pa.RecordBatch, column: str):
    codes = batch.column(column).cast(pa.string()).dictionary_encode()
    names, codes = codes.dictionary.to_pylist() + [None], codes.indices.fill_null(len(codes.dictionary)).to_numpy(zero_copy_only=False)
    for code in np.unique(codes):
        yield names[code], np.flatnonzero(codes == code)


def describe_mix(docs: DataFrame, weights=None, seed: int = 0) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns ``doc_id, size`` (words), ``source_size``, ``target`` (words
    wanted of its source) and ``taken`` (words taken, repeats counted). A
    null text has no words; rows without a source form one. The same rows
    and seed give the same mix.
    """
    shares = plan_mix(docs, weights, seed)

    def describe(batches):
        for batch, texts in tb.text_slices(batches):
            place, size = _orders(batch, texts), tb.find_words(texts).counts()
            taken, whole, target = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64), np.zeros(len(size))
            for source, mine in _by_source(batch, "source"):
                whole[mine], target[mine] = shares[source].size, shares[source].target
                for rows, _ in _takes(shares[source], place[mine]):
                    taken[mine[rows]] += size[mine[rows]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (size, whole, target, taken))],
                                             ["doc_id", "size", "source_size", "target", "taken"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text", "source").mapInArrow(
        describe, f"doc_id {kind}, size long, source_size long, target double, taken long")


def mix_sources(docs: DataFrame, weights=None, seed: int = 0) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time that it is taken.

    Adds ``shard``, the output shard, and ``place``, the row's place in the
    shard's own shuffle; rows come grouped by shard in that order. Columns
    of ``docs`` with these names are replaced.
    """
    shares = plan_mix(docs, weights, seed)
    carried = docs.drop("shard", "place")

    def deal(batches):
        for batch, texts in tb.text_slices(batches):
            order = _orders(batch, texts)
            for source, mine in _by_source(batch, "source"):
                for turn, (rows, shard) in enumerate(_takes(shares[source], order[mine])):
                    place = tb.mix(order[mine[rows]].astype(np.uint64) + np.uint64(turn + seed)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        batch.take(pa.array(mine[rows])).columns + [pa.array(shard), pa.array(place)],
                        batch.schema.names + ["shard", "place"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema]
    return (carried.mapInArrow(deal, ", ".join(columns + ["shard long, place long"]))
                   .repartition("shard").sortWithinPartitions("shard", "place"))
