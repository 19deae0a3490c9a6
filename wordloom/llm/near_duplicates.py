"""Near-duplicate documents by MinHash.

Documents are compared as sets of word shingles. The minima of many
universal hash functions form bands; documents that agree in a band share a
bucket. Large groups of copies make large buckets, so that pairs are never
listed whole: in each round the signatures tell every document the few others
of its buckets that are most like it, these are compared on their full sets,
and linked documents are one component from then on. Rounds pass over what
is linked or was asked for before. A last pass brings together what is left:
every two documents of a bucket that may be alike and are of different
components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir
from . import textblocks as tb
from .components import connected_components


#: Bits of the table that picks documents by id: 4 MB.
SLOTS = 1 << 25


@dataclass(frozen=True)
class Likeness:
    """What counts as a near duplicate, and how it is looked for.

    Sets of ``shingle``-word shingles match if their Jaccard similarity is
    at least ``percent`` / 100. ``bands`` of ``rows`` minima each miss a
    pair at the threshold with probability ``(1 - J**rows) ** bands``.
    ``rounds`` of comparing each document with ``compared`` others join most
    of what belongs together, before the last pass finds the rest.
    """

    shingle: int = 5
    percent: int = 80
    bands: int = 20
    rows: int = 4
    together: int = 1000
    compared: int = 8
    rounds: int = 2
    slack: float = 0.17


def shingles(texts: tb.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, and each text's first one.

    A text with fewer words than a shingle has one: all its words.
    """
    lowered = texts.lowered()
    words = tb.find_words(lowered)
    hashes = tb.word_hashes(lowered, words)
    counts, rows = words.counts(), words.rows()
    windows = tb.window_hashes(hashes, size)
    inside = np.flatnonzero(rows[:len(windows)] == rows[size - 1:]) if len(windows) else np.zeros(0, np.int64)
    found, of = [windows[inside]], [rows[inside]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        at = words.first[short][:, None] + np.arange(n)
        total = np.full(len(short), np.uint64(n))
        for k in range(n):
            total = tb.mix(total * np.uint64(tb.BASE) + hashes[at[:, k]])
        found.append(total)
        of.append(short)
    found, of = np.concatenate(found), np.concatenate(of)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.concatenate(([True], (found[1:] != found[:-1]) | (of[1:] != of[:-1]))) if len(found) else np.zeros(0, bool)
    found, of = found[new], of[new]
    return found, np.searchsorted(of, np.arange(len(texts) + 1))


def _signatures(docs: DataFrame, like: Likeness) -> DataFrame:
    """Per row: set size, fingerprints of the set, band keys and a 240-bit sketch."""
    n = like.bands * like.rows

    def sign(batches):
        factors, offsets = tb.spread(n, 101) | np.uint64(1), tb.spread(n, 202)
        for batch, texts in tb.text_slices(batches):
            found, first = shingles(texts, like.shingle)
            sizes = np.diff(first)
            filled = np.flatnonzero(sizes)
            minima = np.zeros((n, len(texts)), np.uint64)
            if len(filled):
                for k in range(n):
                    minima[k, filled] = np.minimum.reduceat(found * factors[k] + offsets[k], first[filled])
            prints = [np.zeros(len(texts), np.uint64) for _ in range(2)]
            for k, column in enumerate(prints):
                if len(filled):
                    column[filled] = np.add.reduceat(tb.mix(found + np.uint64(17 + k)), first[filled])
            keys = np.zeros((len(texts), like.bands), np.uint64)
            for band in range(like.bands):
                key = np.full(len(texts), np.uint64(band + 1))
                for k in range(band * like.rows, (band + 1) * like.rows):
                    key = tb.mix(key * np.uint64(tb.BASE) + minima[k])
                keys[:, band] = key
            sketches = np.zeros((4, len(texts)), np.uint64)
            for k in range(n):
                sketches[k % 4] = sketches[k % 4] << np.uint64(3) | tb.mix(minima[k]) & np.uint64(7)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * like.bands),
                                             pa.array(keys.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), bands,
                 *(pa.array(s.view(np.int64)) for s in sketches)],
                ["doc_id", "n_shingles", "p0", "p1", "bands", "s0", "s1", "s2", "s3"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, p0 long, p1 long, bands array<long>, "
              "s0 long, s1 long, s2 long, s3 long")


def _slot():
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))


def _marked(ids: DataFrame) -> np.ndarray:
    """A table of ``SLOTS`` bits with those of the ``doc_id`` of ``ids`` set."""
    bits = np.zeros(SLOTS // 8, np.uint8)
    slot = _slot() + 1
    for row in (ids.groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
                   .toLocalIterator()):
        bits[(row.k - 1) * len(row.bits):row.k * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def _sets(docs: DataFrame, ids: DataFrame, like: Likeness) -> DataFrame:
    """Shingle sets of the documents of ``ids``, and of some others.

    A bit table of fixed size picks them where they are read, so that no text
    is shuffled. It lets others pass where ids share a bit.
    """
    bits = _marked(ids)

    def collect(batches):
        picked = (b.filter(pa.array((bits[(slot := b.column("slot").to_numpy()) >> 3] >> (slot & 7) & 1).astype(bool))) for b in batches)
        for batch, texts in tb.text_slices(picked):
            found, first = shingles(texts, like.shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(found.view(np.int64)))],
                ["doc_id", "shingles"])

    return docs.select("doc_id", "text", _slot().alias("slot")).mapInArrow(collect, f"doc_id {dict(docs.dtypes)['doc_id']}, shingles array<long>")


def _written(table: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``bucket, part``, no group cut in two."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rest = pa.concat_tables([t for t in (rest, pa.Table.from_batches([batch])) if t is not None]).combine_chunks()
        if rest is None or batch is not None and len(rest) < rows:
            continue
        bucket, part = rest["bucket"].to_numpy(), rest["part"].to_numpy()
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1
        start = 0
        for cut in [*cuts, len(rest)] if batch is None else cuts:
            if cut - start >= rows or cut == len(rest):
                yield rest.slice(start, cut - start)
                start = cut
        rest = rest.slice(start)


def _spans(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """First and last row (exclusive) of every part."""
    bucket, part = group["bucket"].to_numpy(), group["part"].to_numpy()
    cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1
    return np.concatenate(([0], cuts)), np.append(cuts, len(group))


class _Ranks:
    """How unlike two rows are: by sketch, ties by a hash; ``NEVER`` if they
    are of one component or their sets can't match."""

    NEVER = 1 << 62

    def __init__(self, group: pa.Table, like: Likeness):
        self.me, self.label = (group[c].to_numpy() for c in ("me", "label"))
        self.sketches = [group[f"s{k}"].to_numpy() for k in range(4)]
        # of differing minima half the sketch bits differ
        self.most = 3 * like.bands * like.rows / 2 * (1 - like.percent / 100 + like.slack)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        apart = sum(np.bitwise_count(s[i] ^ s[j]) for s in self.sketches)
        tie = tb.mix((self.me[i] ^ self.me[j]).view(np.uint64)) >> np.uint64(16)
        return np.where((apart <= self.most) & (self.label[i] != self.label[j]), apart.astype(np.int64) << 48 | tie.view(np.int64), self.NEVER)


def _pairs(group: pa.Table, ranks: _Ranks, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows ``i`` that ask, a table of rows ``j`` of their part for each, and their ranks.

    Small parts are taken together, a table column for each distance in rows.
    """
    first, end = _spans(group)
    small = end - first <= 64
    rows = np.flatnonzero(np.repeat(small, end - first) & asking)
    first_of, end_of = np.repeat(first, end - first), np.repeat(end, end - first)
    for start in range(0, len(rows), 1 << 14):
        i = rows[start:start + (1 << 14)]
        width = int((end_of[i] - first_of[i]).max())
        j = first_of[i][:, None] + np.arange(width)
        inside = j < end_of[i][:, None]
        j = np.where(inside, j, i[:, None])  # a row is of its own component
        yield i, j, ranks(i[:, None], j)
    for low, high in zip(first[~small], end[~small]):
        mine = low + np.flatnonzero(asking[low:high])
        for start in range(0, len(mine), 256):
            i = mine[start:start + 256]
            j = np.broadcast_to(np.arange(low, high), (len(i), high - low))
            yield i, j, ranks(i[:, None], j)


def _nearest(group: pa.Table, like: Likeness) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row pairs ``(i, j)`` and their ranks: those ``j`` most like ``i`` that it did not ask for yet."""
    last, found = group["last"].to_numpy(), [(np.zeros(0, np.int64),) * 3]
    for i, j, rank in _pairs(group, _Ranks(group, like), np.ones(len(group), bool)):
        rank = np.where(rank > last[i][:, None], rank, _Ranks.NEVER)
        if rank.shape[1] > like.compared:
            best = np.argpartition(rank, like.compared - 1, axis=1)[:, :like.compared]
            j, rank = np.take_along_axis(j, best, 1), np.take_along_axis(rank, best, 1)
        row, column = np.nonzero(rank != _Ranks.NEVER)
        found.append((i[row], j[row, column], rank[row, column]))
    i, j, rank = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(i, kind="stable")
    return i[order], j[order], rank[order]


def _members(places: DataFrame, labels: DataFrame) -> DataFrame:
    """A row for each document and bucket, with its component."""
    return (places.join(labels.toDF("doc_id", "of"), "doc_id", "left")
                  .select("doc_id", F.xxhash64("doc_id").alias("me"), F.xxhash64(F.coalesce("of", "doc_id")).alias("label"),
                          "s0", "s1", "s2", "s3", "bands", F.inline("buckets")))


def _proposals(places: DataFrame, labels: DataFrame, asked: DataFrame, like: Likeness, turn: int) -> DataFrame:
    """``doc_id, met``: for each document the ``compared`` most like it that it did not ask for yet.

    Large buckets are dealt anew each round into parts of about ``together``
    documents, so that no task holds a whole one. Within a part, the sketches
    of all documents are compared. A document asks for others in the order of
    their likeness, so that the rank of the last one tells which it had.
    """
    kind = dict(places.dtypes)["doc_id"]
    known = (_members(places.join(asked, "doc_id", "left").withColumn("buckets", F.transform("buckets", lambda b: b.withField(
                 "last", F.coalesce("last", F.lit(-1))))).drop("last"), labels).drop("bands")
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "bucket", F.lit(turn)), F.ceil(F.col("n") / like.together)))
             .repartition("bucket", "part").sortWithinPartitions("bucket", "part"))

    def meet(batches):
        for group in _whole_groups(batches, 2 * like.together):
            i, j, rank = _nearest(group, like)
            ids = group["doc_id"].combine_chunks()
            asking, first = np.unique(i, return_index=True)
            near = pa.StructArray.from_arrays([pa.array(rank), ids.take(pa.array(j))], ["rank", "other"])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(asking)), pa.ListArray.from_arrays(pa.array(np.append(first, len(i)).astype(np.int32)), near)],
                ["doc_id", "near"])

    # a document has the same neighbours in many buckets; at most bands * compared differ
    most_alike = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, like.compared)
    return (known.mapInArrow(meet, f"doc_id {kind}, near array<struct<rank long, other {kind}>>")
                 .groupBy("doc_id").agg(most_alike.alias("met")))


def _links(group: pa.Table, like: Likeness) -> tuple[list[int], list[int]]:
    """Row pairs whose sets match, enough of them to join all components that do, within each part."""
    bucket, part, label = (group[c].to_numpy() for c in ("bucket", "part", "label"))
    sets = group["shingles"].combine_chunks()
    size = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(size) - size
    values, number = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    label, mine = np.unique(label, return_inverse=True)[1], np.zeros(len(values), bool)
    new = np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])))
    ends = np.append(np.flatnonzero(new)[1:], len(group))[np.cumsum(new) - 1]
    left, right = [], []
    for i, end in enumerate(ends):
        j = np.arange(i + 1, end)
        # sets match only if their sizes do
        j = j[(label[j] != label[i]) & (100 * np.minimum(size[j], size[i]) >= like.percent * np.maximum(size[j], size[i]))]
        if not len(j):
            continue
        own = number[first[i]:first[i] + size[i]]
        mine[own] = True
        starts = np.cumsum(size[j]) - size[j]
        both = np.add.reduceat(mine[number[np.repeat(first[j] - starts, size[j]) + np.arange(size[j].sum())]], starts, dtype=np.int64)
        mine[own] = False
        j = j[100 * both >= like.percent * (size[i] + size[j] - both)]
        while len(j := j[label[j] != label[i]]):
            left.append(i)
            right.append(j[0])
            label[label == label[j[0]]] = label[i]
    return left, right


def _links_left(places: DataFrame, sets: DataFrame, labels: DataFrame, like: Likeness) -> DataFrame:
    """``a, b``: links between documents of a bucket that the rounds left in different components.

    In each bucket, everyone outside its largest component meets all others.
    A bucket of one component needs no work. Large ones are dealt into parts:
    every part of the former meets every part of all. Two documents that share
    several buckets are compared in the first.
    """
    kind = dict(places.dtypes)["doc_id"]
    members = _members(places, labels).drop("n")
    mixed = (members.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket")
                    .agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("largest"), F.count("*").alias("components"))
                    .filter("components > 1"))
    outside = F.col("label") != F.col("largest.label")
    minor_parts, parts = F.ceil((F.col("n") - F.col("largest.n")) / like.together), F.ceil(F.col("n") / like.together)
    mine, among = F.pmod("me", minor_parts), F.pmod(F.shiftright("me", 20), parts)
    met = F.transform(F.sequence(F.lit(0), minor_parts - 1), lambda k: k * parts + among)
    meets = F.when(outside, F.transform(F.sequence(F.lit(0), parts - 1), lambda k: mine * parts + k)).otherwise(F.array().cast("array<long>"))
    dealt = (members.join(mixed, "bucket")
                    .select("doc_id", "me", "label", "s0", "s1", "s2", "s3", "bands", "bucket", F.explode(F.array_union(met, meets)).alias("part"),
                            outside.alias("outside"), mine.alias("mine"), parts.alias("parts"))
                    .withColumn("asking", F.col("outside") & (F.floor(F.col("part") / F.col("parts")) == F.col("mine"))).drop("outside", "mine", "parts")
                    .repartition("bucket", "part").sortWithinPartitions("bucket", "part"))

    def pending(batches):
        for group in _whole_groups(batches, 2 * like.together):
            wanted, bucket = np.zeros(len(group), bool), group["bucket"].to_numpy()
            bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(-1, like.bands)
            for i, j, rank in _pairs(group, _Ranks(group, like), group["asking"].to_numpy()):
                row, column = np.nonzero(rank != _Ranks.NEVER)
                i, j = i[row], j[row, column]
                first = (bands[i] == bands[j]).argmax(axis=1)
                here = bands[i, first] == bucket[i]
                wanted[i[here]] = wanted[j[here]] = True
            yield from group.select(["doc_id", "bucket", "part", "label"]).filter(pa.array(wanted)).to_batches()

    def link(batches):
        for group in _whole_groups(batches, 2 * like.together):
            ids = group["doc_id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows, pa.int64())) for rows in _links(group, like)], ["a", "b"])

    left = _written(dealt.mapInArrow(pending, f"doc_id {kind}, bucket long, part long, label long"), "pending")
    return _written(left.join(sets, "doc_id").repartition("bucket", "part").sortWithinPartitions("bucket", "part")
                        .mapInArrow(link, f"a {kind}, b {kind}"), "links")


def near_duplicate_classes(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach. ASCII
    letters count as lower case. Null, empty and blank texts have no
    shingles and link with nothing. Rows without a ``doc_id`` have no
    component; rows that share a ``doc_id`` are one document.
    """
    signed = _written(_signatures(docs, like), "signatures")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")

    # equal sets need no comparison; the smallest doc_id stands for them
    same = usable.groupBy("p0", "p1", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = _written(usable.join(same, ["p0", "p1", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
                            .filter("a != b").distinct(), "copies")
    entries = (usable.join(copies, usable.doc_id == copies.a, "left_anti")
                     .select("doc_id", F.explode("bands").alias("bucket")))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    places = _written(entries.join(shared, "bucket").groupBy("doc_id").agg(F.collect_set(F.struct("bucket", "n")).alias("buckets"))
                             .join(usable.select("doc_id", "s0", "s1", "s2", "s3", "bands").distinct(), "doc_id"), "places")
    sets = _written(_sets(docs, places, like), "shingle_sets")

    copied = connected_components(copies)
    labels = tested = copied.limit(0)  # labels: of the documents in buckets
    asked = copied.limit(0).select(F.col("a").alias("doc_id"), F.lit(0).cast("long").alias("last"))
    for turn in range(like.rounds):
        proposed = _written(_proposals(places, labels, asked, like, turn), "proposals")
        both = F.size(F.array_intersect("x", "y"))
        pairs = (proposed.select("doc_id", F.explode("met.other").alias("other"))
                         .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())
        compared = _written(
            pairs.join(tested, ["a", "b"], "left_anti").join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                 .select("a", "b", (100 * both >= like.percent * (F.size("x") + F.size("y") - both)).alias("alike")), "compared")
        if not compared.filter("alike").limit(1).count():
            break
        labels = connected_components(labels.union(compared.filter("alike").select("a", "b")))
        tested = tested.union(compared.select("a", "b"))
        asked = asked.union(proposed.select("doc_id", F.array_max("met.rank"))).groupBy("doc_id").agg(F.max("last").alias("last"))
    links = _links_left(places, sets, labels, like)
    if links.limit(1).count():
        labels = connected_components(labels.union(links))
    return (signed.select("doc_id", "n_shingles")
                  .join(copied.toDF("doc_id", "first"), "doc_id", "left").withColumn("first", F.coalesce("first", "doc_id"))
                  .join(labels.toDF("first", "component_id"), "first", "left")
                  .select("doc_id", "n_shingles", F.coalesce("component_id", "first").alias("component_id")))
