"""Corpus-wide totals of very many keys, brought back to where they are used.

Documents are dealt into blocks of a few megabytes. A block sends its
distinct keys (hashes of words, word pairs, passages) as sorted packed
arrays, one array for each range of key values; a range's task adds up the
blocks' counts and answers each block with an array in the same order. A
frequent key costs one entry per block, so that no key makes a task large.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import textblocks as tb

BLOCK_BYTES = 8 << 20
#: Bytes of text whose keys meet in one task, on average.
RANGE_BYTES = 32 << 20

Keys = dict[str, tuple[np.ndarray, np.ndarray]]

#: Bytes sent of each key of a kind, beyond the bits that its range tells.
WIDTHS = {"exact": 8, "short": 5}


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(docs: DataFrame, size: int, *key: str) -> DataFrame:
    """``docs`` with the number of its ``block``; equal rows share a block."""
    blocks = max(1, -(-size // BLOCK_BYTES))
    return docs.withColumn("block", F.expr(f"pmod(xxhash64({', '.join(key)}), {blocks})"))


def packed(keys: np.ndarray, width: int, bits: int) -> bytes:
    """The ``width`` bytes of each key that follow its first ``bits`` bits."""
    rest = (keys << np.uint64(bits)).astype(">u8")
    return rest.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    whole = np.zeros((len(data) // width, 8), np.uint8)
    whole[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return whole.reshape(-1).view(">u8").astype(np.uint64)


def packed_counts(counts: np.ndarray) -> bytes:
    """Counts as four planes of bytes, lowest first: most are small, and runs of zeros compress away."""
    return np.ascontiguousarray(counts.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def unpacked_counts(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1).astype(np.int64)


def counted(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's weights."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(weights[order], first) if len(keys) else weights


def range_bits(size: int) -> int:
    """Leading bits of a key that tell its range, for so much text."""
    return max(0, (size // RANGE_BYTES).bit_length())


QUESTION = "kind string, part long, block long, keys binary, counts binary"


def questions(block: int, found: Keys, kinds: dict[str, str], bits: int) -> pa.Table:
    """A block's sorted distinct keys and counts, cut by range."""
    rows = []
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    for kind, (keys, counts) in found.items():
        cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
        for part in np.flatnonzero(np.diff(cuts)):
            mine = slice(cuts[part], cuts[part + 1])
            rows.append((kind, int(part), block, packed(keys[mine], WIDTHS[kinds[kind]], bits),
                         packed_counts(counts[mine])))
    types = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["kind", "part", "block", "keys", "counts"])


def answered(asked: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """``(block, kind, part, totals)``: sums over all blocks for each block's keys."""
    def answer(table: pa.Table) -> pa.Table:
        width = WIDTHS[kinds[table.column("kind")[0].as_py()]]
        keys = [unpacked(k.as_py(), width) for k in table.column("keys")]
        counts = np.concatenate([unpacked_counts(c.as_py()) for c in table.column("counts")])
        known, totals = counted(np.concatenate(keys), counts)
        totals = np.minimum(totals, 0xFFFFFFFF)
        answers = [packed_counts(totals[np.searchsorted(known, k)]) for k in keys]
        return pa.table([table.column("block"), table.column("kind"), table.column("part"), pa.array(answers, pa.binary())],
                        ["block", "kind", "part", "totals"])

    return asked.groupBy("kind", "part").applyInArrow(answer, "block long, kind string, part long, totals binary")


def total_counts(blocks: DataFrame, size: int, keys_of: Callable[[pa.Table], Keys], kinds: dict[str, str]) -> DataFrame:
    """For each block the corpus totals of its keys; ``totals_of`` reads them.

    ``keys_of`` gives a block's sorted distinct keys and counts by kind;
    ``kinds`` names each kind's entry of ``WIDTHS``.
    """
    bits = range_bits(size)

    def ask(table: pa.Table) -> pa.Table:
        return questions(table.column("block")[0].as_py(), keys_of(table), kinds, bits)

    return answered(blocks.groupBy("block").applyInArrow(ask, QUESTION), kinds)


def totals_of(answers: pa.Table, kind: str) -> np.ndarray:
    """Totals in the order of the block's sorted keys of ``kind``."""
    found = sorted((p.as_py(), t.as_py()) for k, p, t in zip(*(answers.column(c) for c in ("kind", "part", "totals")))
                   if k.as_py() == kind)
    return np.concatenate([unpacked_counts(t) for _, t in found] or [np.zeros(0, np.int64)])


def with_totals(blocks: DataFrame, answers: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``use(block's rows, its answers)`` for every block."""
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(use, schema)
