"""Finding benchmark passages in documents with suffix arrays.

Each task sorts the word suffixes of its own documents, shard by shard, and
looks up every suffix of the benchmark items by binary search, one word
deeper at a time. That gives the longest verbatim match of each benchmark
suffix and all its places in the shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import textblocks as tb

#: Consecutive words that make a match.
WINDOW = 10
#: Bytes of document text in one suffix array.
SHARD_BYTES = 4 << 20
#: Benchmark text that is looked up in one pass over the documents.
BLOCK_BYTES = 4_000_000


@dataclass(frozen=True)
class Items:
    """Benchmark items: ids, word hashes end to end and each item's first word."""

    ids: list[str]
    words: np.ndarray
    first: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every window."""
        lengths = np.diff(self.first)
        item = np.repeat(np.arange(len(lengths)), np.where(lengths < width, np.minimum(lengths, 1), lengths - width + 1))
        nth = np.arange(len(item)) - np.searchsorted(item, item)
        return self.first[item] + nth, np.minimum(lengths[item], width), item


def _items(rows) -> Items:
    texts = tb.texts_of(pa.array([text for _, text in rows], pa.string())).lowered()
    words = tb.find_words(texts, tb.ALPHANUMERIC)
    return Items([str(i) for i, _ in rows], tb.word_hashes(texts, words), words.first)


def _blocks(benchmark: DataFrame):
    """The benchmark in blocks that fit a task's memory."""
    rows, size = [], 0
    named = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).distinct()
    for item_id, text in named.toLocalIterator():
        rows.append((item_id, text))
        size += len(text)
        if size > BLOCK_BYTES:
            yield _items(rows)
            rows, size = [], 0
    if rows:
        yield _items(rows)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in order of their first ``depth`` codes.

    Codes are positive and below 2**21. Suffixes are ranked by three codes,
    then by doubling the compared length.
    """
    n = len(codes)
    padded = np.concatenate((codes, np.zeros(2, np.int64)))
    keys = padded[:n] << 42 | padded[1:n + 1] << 21 | padded[2:n + 2]
    width = 3
    while True:
        order = np.argsort(keys)
        if width >= depth:
            return order
        ranked = keys[order]
        ranks = np.zeros(n + width, np.int64)
        ranks[order] = np.concatenate(([1], 1 + np.cumsum(ranked[1:] != ranked[:-1])))
        keys = ranks[:n] << 32 | ranks[width:n + width]
        width *= 2


def longest_matches(codes: np.ndarray, suffixes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binary search of each row of ``wanted`` (codes, -1 beyond its end) in a suffix array.

    Returns how many leading codes have a match, and the range of
    ``suffixes`` that share them.
    """
    low = np.zeros(len(wanted), np.int64)
    high = np.full(len(wanted), len(suffixes), np.int64)
    length = np.zeros(len(wanted), np.int64)
    padded = np.concatenate((codes, np.zeros(wanted.shape[1], codes.dtype)))
    active = np.arange(len(wanted))
    for depth in range(wanted.shape[1]):
        active = active[wanted[active, depth] >= 0]
        if not len(active):
            break
        code = wanted[active, depth]
        bounds = []
        for beyond in (code, code + 1):  # first suffix in the range with a code of at least this
            left, right = low[active].copy(), high[active].copy()
            while (open_ := left < right).any():
                middle = (left + right) // 2
                below = open_ & (padded[suffixes[np.minimum(middle, len(suffixes) - 1)] + depth] < beyond)
                left = np.where(below, middle + 1, left)
                right = np.where(open_ & ~below, middle, right)
            bounds.append(left)
        found = bounds[0] < bounds[1]
        active = active[found]
        low[active], high[active], length[active] = bounds[0][found], bounds[1][found], depth + 1
    return length, low, high


def _find(texts: tb.Texts, items: Items, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text: ``(start, end)`` word runs that are hit, and items found."""
    lowered = texts.lowered()
    words = tb.find_words(lowered, tb.ALPHANUMERIC)
    nothing = [(np.zeros((0, 2), np.int64), np.zeros(0, np.int64))] * len(texts)
    if not len(words) or not len(items.words):
        return nothing
    hashes = tb.word_hashes(lowered, words)
    vocabulary = tb.distinct(items.words)

    # codes: the benchmark's words in order; other words can't match and are left out, as are texts' ends
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    starts, lengths, item = items.windows(width)
    at = np.flatnonzero(known)
    if not len(at):
        return nothing
    rows = words.rows()[at]
    cut = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(rows) > 0)))
    seat = np.arange(len(at)) + np.cumsum(cut)          # a gap before each unbroken stretch
    used, codes = np.unique(place[at], return_inverse=True)
    stream = np.ones(seat[-1] + 1, np.int64)            # 1 stands for a gap
    stream[seat] = codes + 2
    origin = np.zeros(len(stream), np.int64)
    origin[seat] = at
    suffixes = suffix_array(stream, width)

    item_place = np.searchsorted(vocabulary, items.words)
    slot = np.minimum(np.searchsorted(used, item_place), len(used) - 1)
    absent = len(used) + 2                              # neither a word, nor a gap, nor what follows the end
    item_codes = np.where(used[slot] == item_place, slot + 2, absent)
    reach = np.arange(width)
    wanted = np.concatenate((item_codes, np.zeros(width, np.int64)))[starts[:, None] + reach]
    wanted[reach >= lengths[:, None]] = -1
    length, low, high = longest_matches(stream, suffixes, wanted)
    whole = length == lengths
    item, low, high, lengths = item[whole], low[whole], high[whole], lengths[whole]
    if not len(item):
        return nothing

    # places of each distinct range, and its items
    ranges, of = np.unique(np.column_stack((low, high, lengths)), axis=0, return_inverse=True)
    size = ranges[:, 1] - ranges[:, 0]
    number = np.repeat(np.arange(len(ranges)), size)
    places = suffixes[ranges[number, 0] + np.arange(len(number)) - np.repeat(np.cumsum(size) - size, size)]
    first = origin[places]
    last = first + ranges[number, 2]
    hit = tb.covered(first, last, len(words))
    row = words.rows()[first]
    order = np.argsort(of.reshape(-1), kind="stable")
    item_at = np.searchsorted(of.reshape(-1)[order], np.arange(len(ranges) + 1))
    found = list(nothing)
    by_row = np.argsort(row, kind="stable")
    for text in np.unique(row):
        mine = number[by_row[np.searchsorted(row[by_row], text):np.searchsorted(row[by_row], text, "right")]]
        start, stop = words.first[text], words.first[text + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[start:stop].view(np.int8), [0]))))
        items_found = np.unique(np.concatenate([item[order[item_at[r]:item_at[r + 1]]] for r in np.unique(mine)]))
        found[text] = (edges.reshape(-1, 2), items_found)
    return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` with what each row shares with the benchmark.

    A window is ``width`` consecutive words of an item, or a whole shorter
    item. Adds ``n_words`` (long), ``hit_words``, an array of word ranges
    ``(start, end)`` inside occurring windows, and ``items``, the ids of the
    items with such windows. Columns of ``docs`` with these names are
    replaced. Null and empty texts and items have no words. The benchmark is
    taken in blocks of bounded size, each looked up in all documents.
    """
    ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    found = (docs.drop("n_words", "hit_words", "items")
                 .withColumns({"n_words": F.lit(0).cast("long"),
                               "hit_words": F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)"),
                               "items": F.expr("cast(array() as array<string>)")}))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)

    def search(block):
        def run(batches):
            items = Items(*block.value)
            for batch, texts in tb.text_slices(batches, max_bytes=SHARD_BYTES):
                n_words = tb.find_words(texts, tb.ALPHANUMERIC).counts()
                hits, ids = batch.columns[-2].to_pylist(), batch.columns[-1].to_pylist()
                for row, (runs, seen) in enumerate(_find(texts, items, width)):
                    if len(seen):
                        hits[row] = _union(hits[row], runs)
                        ids[row] = sorted({*ids[row], *(items.ids[i] for i in seen)})
                yield pa.RecordBatch.from_arrays(
                    batch.columns[:-3] + [pa.array(n_words), pa.array(hits, ranges), pa.array(ids, pa.list_(pa.string()))],
                    batch.schema.names)
        return run

    context = docs.sparkSession.sparkContext
    searched = False
    for items in _blocks(benchmark):
        found = found.mapInArrow(search(context.broadcast((items.ids, items.words, items.first))), schema)
        searched = True
    if not searched:  # nothing to look for, but words are still counted
        found = found.mapInArrow(search(context.broadcast(([], np.zeros(0, np.uint64), np.zeros(1, np.int64)))), schema)
    return found


def _union(known: list[dict], runs: np.ndarray) -> list[dict]:
    merged: list[dict] = []
    for start, end in sorted([(r["start"], r["end"]) for r in known] + runs.tolist()):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged
