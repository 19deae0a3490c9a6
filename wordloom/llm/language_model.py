"""Scoring texts with a bigram model smoothed by deleted interpolation.

A word's probability mixes three estimates: its share after the previous
word, its share of all words, and a uniform one. The mixture depends on how
often the previous word was seen, and is learned by expectation-maximisation
on counts from which the scored occurrence itself is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir
from . import key_counts as kc
from . import textblocks as tb

#: Ends every text, and stands before its first word.
END = np.uint64(0x2545F4914F6CDD1D)

#: Context frequencies share mixture weights by powers of two.
BUCKETS = 24
#: Steps of the estimates in the table that expectation-maximisation runs on, per factor of 2.
STEPS, LEVELS = 2, 80


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (each text's words, then an end), of all word
    pairs, and each text's first token."""
    texts = tb.texts_of(table.column("text")).lowered()
    tokens, lengths = [], []
    for _, part in tb.runs(texts):
        words = tb.find_words(part)
        tokens.append(np.insert(tb.word_hashes(part, words), words.first[1:], END))
        lengths.append(words.counts() + 1)
    tokens = np.concatenate(tokens)
    first = np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
    before = np.concatenate(([END], tokens[:-1]))
    return tokens, tb.mix(before * np.uint64(tb.BASE) + tokens), first


def _training_keys(table: pa.Table) -> kc.Keys:
    tokens, pairs, first = _tokens(table)
    learned = np.repeat(~table.column("held_out").to_numpy(), np.diff(first)).astype(np.int64)
    return {"word": kc.counted(tokens, learned), "pair": kc.counted(pairs, learned)}


def _token_counts(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Each text's training counts of its tokens and word pairs, as packed arrays."""
    tokens, pairs, first = _tokens(table)
    columns = []
    for kind, keys in (("word", tokens), ("pair", pairs)):
        counts = kc.totals_of(answers, kind)[np.searchsorted(tb.distinct(keys), keys)]
        columns.append(pa.array([kc.packed_counts(counts[a:b]) for a, b in zip(first, first[1:])], pa.binary()))
    return pa.table([table.column("doc_id"), table.column("held_out"), *columns], ["doc_id", "held_out", "words", "pairs"])


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, words, pairs)``: training counts of every token.

    ``docs`` has ``doc_id, text, held_out``; texts that are held out are
    looked up but not counted. The table is written to the job's folder.
    """
    size = kc.text_bytes(docs)
    blocks = kc.in_blocks(docs, size, "doc_id", "text")
    answers = kc.total_counts(blocks, size, _training_keys, {"word": "exact", "pair": "short"})
    kind = dict(docs.dtypes)["doc_id"]
    counts = kc.with_totals(blocks, answers, _token_counts,
                            f"doc_id {kind}, held_out boolean, words binary, pairs binary")
    path = new_run_dir(docs.sparkSession, "token_counts")
    counts.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of words, contexts and pairs, and each text's first token.

    The context of a text's first word is the end token, its last.
    """
    words = [kc.unpacked_counts(x.as_py()) for x in batch.column("words")]
    first = np.concatenate(([0], np.cumsum([len(x) for x in words])))
    words = np.concatenate(words)
    contexts = np.concatenate(([0], words[:-1]))
    contexts[first[:-1]] = words[first[1:] - 1]
    pairs = np.concatenate([kc.unpacked_counts(x.as_py()) for x in batch.column("pairs")])
    return words, contexts, pairs, first


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(contexts + 1)).astype(np.int64), BUCKETS - 1)


def _pieces(batches, rows: int = 200):
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _evidence(counts: DataFrame) -> tuple[int, int, np.ndarray]:
    """Training tokens, distinct ones, and how often each combination of
    context bucket and estimates occurs with the token itself left out."""
    def gather(batches):
        table = np.zeros(BUCKETS * LEVELS * LEVELS, np.int64)
        tokens, distinct = 0, 0.0
        for batch in _pieces(batches):
            words, contexts, pairs, first = _arrays(batch)
            learned = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
            words, contexts, pairs = words[learned], contexts[learned], pairs[learned]
            tokens += len(words)
            distinct += (1.0 / words).sum()  # each distinct word adds up to 1
            with np.errstate(divide="ignore"):
                after = np.where(pairs > 1, 1 - STEPS * np.log2((pairs - 1) / np.maximum(contexts - 1, 1)), 0)
                alone = np.where(words > 1, 1 + STEPS * np.log2(np.maximum(words - 1, 1)), 0)
            cell = (_bucket(contexts - 1) * LEVELS + np.clip(np.rint(after), 0, LEVELS - 1).astype(np.int64)) * LEVELS
            table += np.bincount(cell + np.clip(np.rint(alone), 0, LEVELS - 1).astype(np.int64), minlength=len(table))
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-1, -2], at))),
                                          pa.array(np.concatenate(([tokens, distinct], table[at])))], ["cell", "n"])

    found = {r.cell: r.n for r in counts.mapInArrow(gather, "cell long, n double")
                                        .groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    table = np.zeros(BUCKETS * LEVELS * LEVELS)
    for cell, n in found.items():
        if cell >= 0:
            table[cell] = n
    return int(found.get(-1, 0)), round(found.get(-2, 0)), table.reshape(BUCKETS, LEVELS, LEVELS)


def learn_mixture(table: np.ndarray, tokens: int, distinct: int, rounds: int = 60) -> np.ndarray:
    """Weights (after the context, alone, uniform) of each context bucket."""
    level = np.arange(LEVELS)
    after = np.where(level > 0, 2.0 ** (-(level - 1) / STEPS), 0)
    alone = np.where(level > 0, 2.0 ** ((level - 1) / STEPS), 0) / max(tokens - 1, 1)
    estimates = np.stack(np.broadcast_arrays(after[:, None], alone[None, :], 1.0 / (distinct + 1)))
    weights = np.tile([0.3, 0.6, 0.1], (len(table), 1))
    weights[0] = 0, 0.9, 0.1  # nothing is known after an unseen context
    for bucket, seen in enumerate(table):
        for _ in range(rounds if seen.any() else 0):
            share = weights[bucket][:, None, None] * estimates
            gained = (seen * share / share.sum(0)).sum((1, 2)) + np.array([0, 0, 1e-3])
            weights[bucket] = gained / gained.sum()
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns
    from rows that aren't held out. ASCII letters count as lower case, words
    are separated by ASCII whitespace, and an end token follows the last
    word. Returns a row per input row: ``doc_id, held_out, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single words with 0.5 added to every count) and ``score``. A null text
    is empty and a null ``held_out`` counts as false.
    """
    named = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"),
                        F.coalesce(F.col("held_out"), F.lit(False)).alias("held_out"))
    counts = count_tokens(named)
    tokens, distinct, table = _evidence(counts)
    weights = learn_mixture(table, tokens, distinct)

    def score(batches):
        for batch in _pieces(batches):
            words, contexts, pairs, first = _arrays(batch)
            mixture = weights[_bucket(contexts)].T
            chance = (mixture[0] * pairs / np.maximum(contexts, 1) + mixture[1] * words / max(tokens, 1)
                      + mixture[2] / (distinct + 1))
            base = np.log10((words + 0.5) / (tokens + 0.5 * (distinct + 1)))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat((words > 0).astype(np.int64), first[:-1])), pa.array(np.full(n, tokens)),
                 pa.array(np.add.reduceat(base, first[:-1])), pa.array(np.add.reduceat(np.log10(chance), first[:-1]))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = dict(named.dtypes)["doc_id"]
    return counts.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                    "train_tokens long, base_score double, score double")
