"""Removing long passages that occur more than once in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts
anywhere else. Comparing every byte position with all others would move many
times the corpus, so the work is done at anchors: of all strings of ``core``
bytes inside a window of ``length`` bytes, the one with the smallest hash.
Equal windows have equal anchors wherever they stand, and neighbouring
windows share one. All hashes come from prefix sums of the text.

1. The corpus totals of every anchor's core, and of the whole stretch of its
   windows, settle nearly all windows: a core that occurs once has no
   repeated window, and a stretch that occurs twice has repeated ones only.
2. Windows at the edge of a repeated passage are totalled one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..workspace import new_run_dir
from . import key_counts as kc
from . import textblocks as tb

LENGTH = 400
CORE = 272

_POSITION = np.uint64(0xFFFFFFFF)


def _anchors(texts: tb.Texts, length: int, core: int):
    """Hashes of each anchor's core and stretch, the first and last start of
    its windows, and the prefix hashes of the texts."""
    prefix = tb.prefix_hashes(texts.data)
    inverse = tb.INVERSE_POWERS.first(len(prefix))
    n = len(texts.data) - length + 1
    if n <= 0:
        nothing = np.zeros(0, np.int64)
        return nothing.astype(np.uint64), nothing.astype(np.uint64), nothing, nothing, prefix
    cores = (prefix[core:] - prefix[:-core]) * inverse[:len(prefix) - core]

    # the smallest hash among the cores of each window, and the first place that has it
    span = length - core + 1
    ranked = np.full(-(-len(cores) // span) * span, ~np.uint64(0))
    ranked[:len(cores)] = cores & ~_POSITION | np.arange(len(cores), dtype=np.uint64)
    ranked = ranked.reshape(-1, span)
    forward = np.minimum.accumulate(ranked, axis=1).reshape(-1)
    backward = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchor = (np.minimum(backward[:n], forward[span - 1:span - 1 + n]) & _POSITION).astype(np.int64)

    # windows that lie in one text, grouped by anchor
    counts = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    starts = np.repeat(texts.offsets[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    if not len(starts):
        return cores[:0], cores[:0], starts, starts, prefix
    begins = np.flatnonzero(np.concatenate(([True], (np.diff(starts) > 1) | (np.diff(anchor[starts]) != 0))))
    first, last = starts[begins], starts[np.concatenate((begins[1:], [len(starts)])) - 1]
    return (tb.mix(cores[anchor[first]]), tb.mix(tb.substring_hashes(prefix, first, last + length)), first, last, prefix)


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions from ``first`` to ``last`` of every pair, in order."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _windows(prefix: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return tb.mix(tb.substring_hashes(prefix, starts, starts + length))


class _Block:
    """The anchors of a block's texts, with the totals known of them."""

    def __init__(self, table: pa.Table, length: int, core: int):
        self.length = length
        self.texts = tb.texts_of(table.column("text"))
        self.parts = [(rows, part, *_anchors(part, length, core)) for rows, part in tb.runs(self.texts)]
        self.cores, self.stretches = (np.concatenate([p[k] for p in self.parts] or [np.zeros(0, np.uint64)]) for k in (2, 3))

    def settle(self, answers: pa.Table):
        """Which anchors have repeated windows only, and which are to be looked at window by window."""
        cores = kc.totals_of(answers, "core")[np.searchsorted(tb.distinct(self.cores), self.cores)]
        stretches = kc.totals_of(answers, "stretch")[np.searchsorted(tb.distinct(self.stretches), self.stretches)]
        self.repeated = stretches > 1
        self.open = cores > stretches  # other places have the core, but not the whole stretch

    def open_windows(self) -> np.ndarray:
        hashes, at = [np.zeros(0, np.uint64)], 0
        for _, _, cores, _, first, last, prefix in self.parts:
            mine = self.open[at:at + len(cores)]
            hashes.append(_windows(prefix, _spread(first[mine], last[mine]), self.length))
            at += len(cores)
        return np.concatenate(hashes)


def _ones(keys: np.ndarray):
    return kc.counted(keys, np.ones(len(keys), np.int64))


def find_repeats(docs: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """Repeated passages of every text and what is left without them.

    Returns ``doc_id``, ``n_bytes``, ``repeats`` (maximal removed byte
    ranges ``(start, end)``) and ``kept`` (the other bytes, end to end) for
    every row of ``docs``, which has ``doc_id`` and ``text``. A repeated row
    repeats its text. Texts under ``length`` bytes, null and empty ones stay
    whole. Strings are judged on the input, not on what is left of it.
    """
    spark = docs.sparkSession
    size = kc.text_bytes(docs)
    blocks = kc.in_blocks(docs.select("doc_id", "text"), size, "doc_id", "text")

    def anchors(table: pa.Table) -> kc.Keys:
        block = _Block(table, length, core)
        return {"core": _ones(block.cores), "stretch": _ones(block.stretches)}

    path = new_run_dir(spark, "anchor_totals")
    kc.total_counts(blocks, size, anchors, {"core": "short", "stretch": "exact"}).write.parquet(path)
    settled = spark.read.parquet(path)

    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length, core)
        block.settle(answers)
        keys = {"window": _ones(block.open_windows())}
        return kc.questions(table.column("block")[0].as_py(), keys, {"window": "exact"}, kc.range_bits(size))

    asked = kc.with_totals(blocks, settled, ask, kc.QUESTION)
    windows = kc.answered(asked, {"window": "exact"})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length, core)
        block.settle(answers)
        hashes = block.open_windows()
        again = kc.totals_of(answers, "window")[np.searchsorted(tb.distinct(hashes), hashes)] > 1
        repeats, kept, at, window = [], [], 0, 0
        for _, part, cores, _, first, last, _ in block.parts:
            whole = block.repeated[at:at + len(cores)]
            single = _spread(first[block.open[at:at + len(cores)]], last[block.open[at:at + len(cores)]])
            mine = single[again[window:window + len(single)]]
            gone = tb.covered(np.concatenate((first[whole], mine)), np.concatenate((last[whole], mine)) + length, len(part.data))
            for start, end in zip(part.offsets, part.offsets[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone[start:end].view(np.int8), [0]))))
                repeats.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(part.data[start:end][~gone[start:end]].tobytes() if len(edges) else part.data[start:end].tobytes())
            at, window = at + len(cores), window + len(single)
        ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([table.column("doc_id"), pa.array(np.diff(block.texts.offsets)), pa.array(repeats, ranges),
                         pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "repeats", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    return kc.with_totals(blocks, settled.unionByName(windows), remove,
                          f"doc_id {kind}, n_bytes long, repeats array<struct<start:bigint,end:bigint>>, kept binary")
