"""A small convolutional network that tells toxic documents.

Words are hashed into a table of embeddings. Filters over one to three
consecutive words look for telling phrases anywhere in a text; the strongest
answer of each filter feeds a logistic output, so that one phrase in a long
text counts as much as in a short one. Training reads every labelled document:
they are dealt into shards, each round lets every shard's task go through its
documents from the same network, and what the tasks changed is averaged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import textblocks as tb


#: Inflected words share their first bytes.
STEM_BYTES = 7


@dataclass(frozen=True)
class Settings:
    """``shard_bytes`` is about how much labelled text one task learns from;
    it goes through it ``passes`` times before results are averaged.

    Training ends once ``patience`` rounds in a row have not brought the mean
    loss ``settled`` below its least value.
    """

    buckets: int = 1 << 16
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    shard_bytes: int = 32 << 20
    passes: int = 8
    settled: float = 0.001
    patience: int = 3
    batch: int = 32
    rate: float = 0.05
    seed: int = 5


def word_buckets(texts: tb.Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hash buckets of every word and each text's first word.

    Words are lower-case letters and digits. The second bucket is that of
    the word's beginning, which inflected forms share.
    """
    lowered = texts.lowered()
    words = tb.find_words(lowered, tb.ALPHANUMERIC)
    prefix = tb.prefix_hashes(lowered.data)
    stems = np.minimum(words.ends, words.starts + STEM_BYTES)
    hashes = [tb.mix(tb.substring_hashes(prefix, words.starts, ends)) for ends in (words.ends, stems)]
    return np.column_stack([(h ^ np.uint64(k)) % np.uint64(buckets) for k, h in enumerate(hashes)]).astype(np.int64), words.first


class PhraseNetwork:
    """The network; ``scores`` gives the probability of label 1 for each text."""

    def __init__(self, settings: Settings, values: np.ndarray | None = None):
        shapes = {"embeddings": (settings.buckets, settings.dimensions),
                  **{width: (width, settings.dimensions, settings.filters) for width in settings.widths},
                  "bias": (settings.filters * len(settings.widths),), "output": (settings.filters * len(settings.widths),), "constant": (1,)}
        ends = np.cumsum([np.prod(shape) for shape in shapes.values()])
        self.settings = settings
        self.values = np.zeros(ends[-1], np.float32) if values is None else values
        self.parts = {name: slice(end - int(np.prod(shape)), end) for end, (name, shape) in zip(ends.tolist(), shapes.items())}
        self.shapes = shapes
        named = self.named(self.values)
        self.embeddings, self.bias, self.output, self.constant = (named[n] for n in ("embeddings", "bias", "output", "constant"))
        self.filters = [named[width] for width in settings.widths]
        if values is None:
            rng = np.random.default_rng(settings.seed)
            self.embeddings[:] = rng.normal(0, 0.1, self.embeddings.shape)
            for f in self.filters:
                f[:] = rng.normal(0, 0.5, f.shape)
            self.output[:], self.constant[:] = 0.5, -1.0

    def __reduce__(self):
        return PhraseNetwork, (self.settings, self.values)

    def named(self, flat: np.ndarray) -> dict:
        """The parts of an array that is laid out like ``values``."""
        return {name: flat[part].reshape(self.shapes[name]) for name, part in self.parts.items()}

    def _answers(self, parts: list[np.ndarray], first: np.ndarray) -> np.ndarray:
        """What a filter answers at every word; ``parts`` holds each word's share by position."""
        answers = np.full(parts[0].shape, -np.inf, np.float32)
        m = len(answers) - len(parts) + 1
        if m > 0:
            answers[:m] = sum(part[j:j + m] for j, part in enumerate(parts))
        for j in range(1, len(parts)):  # phrases that would run into the next text
            ends = first[1:] - j
            answers[ends[ends >= first[:-1]]] = -np.inf
        return answers

    def _strongest(self, answers: list[np.ndarray], first: np.ndarray) -> np.ndarray:
        """The largest answer of every filter in every text."""
        best = np.full((len(first) - 1, len(self.bias)), -np.inf, np.float32)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            best[filled] = np.concatenate([np.maximum.reduceat(a, first[filled], axis=0) for a in answers], axis=1)
        return best

    def _probability(self, best: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.maximum(best + self.bias, 0) @ self.output + self.constant).astype(np.float64)))

    def tables(self) -> list[list[np.ndarray]]:
        """Each bucket's share in each filter's answer, so that scoring only adds up."""
        return [[self.embeddings @ f[j] for j in range(len(f))] for f in self.filters]

    def scores(self, words: np.ndarray, first: np.ndarray, tables) -> np.ndarray:
        answers = [self._answers([part[words[:, 0]] + part[words[:, 1]] for part in table], first) for table in tables]
        return self._probability(self._strongest(answers, first))

    def learn(self, words: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray, seen: np.ndarray, rng) -> float:
        """Go through some texts once by gradient descent (Adagrad); the mean loss.

        ``weight`` is that of each label. ``seen`` holds the squares of all
        gradients so far, laid out like ``values``.
        """
        s, values, squares, loss = self.settings, self.named(self.values), self.named(seen), 0.0
        weight = weight[labels]

        def step(name, gradient, at=slice(None)):
            squares[name][at] += gradient ** 2
            values[name][at] -= s.rate * gradient / np.sqrt(squares[name][at])

        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // s.batch)):
            mine = np.concatenate([words[first[i]:first[i + 1]] for i in chosen]).astype(np.int64)
            starts = np.concatenate(([0], np.cumsum(first[chosen + 1] - first[chosen])))
            vectors = self.embeddings[mine].sum(1)
            answers = [self._answers([vectors @ f[j] for j in range(len(f))], starts) for f in self.filters]
            best = self._strongest(answers, starts)
            value = np.maximum(best + self.bias, 0)
            probability = self._probability(best)
            loss -= weight[chosen] @ np.log(np.maximum(np.where(labels[chosen] == 1, probability, 1 - probability), 1e-12)) / len(labels)
            error = (weight[chosen] * (probability - labels[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * self.output * (value > 0)
            moved, amounts, changes = [], [], []
            for k, f in enumerate(self.filters):
                change = np.zeros_like(f)
                for n in range(s.filters):
                    column = k * s.filters + n
                    rows = np.flatnonzero(back[:, column])
                    hits = np.flatnonzero(answers[k][:, n] == np.repeat(best[:, column], np.diff(starts)))
                    at = hits[np.searchsorted(hits, starts[rows])]
                    for j in range(len(f)):
                        change[j, :, n] = back[rows, column] @ vectors[at + j]
                        moved.append(mine[at + j].reshape(-1))
                        amounts.append(np.repeat(back[rows, column], 2)[:, None] * f[j, :, n])
                changes.append(change)
            buckets, place = np.unique(np.concatenate(moved), return_inverse=True)
            gradient = np.zeros((len(buckets), s.dimensions), np.float32)
            np.add.at(gradient, place, np.concatenate(amounts))
            step("embeddings", gradient, buckets)
            for width, change in zip(s.widths, changes):
                step(width, change)
            step("bias", back.sum(0))
            step("output", error @ value)
            self.constant -= 0.2 * error.sum()
        return float(loss)


def _until_settled(settings: Settings, go: Callable[[int], list[float]]) -> None:
    """Call ``go`` with the number of the turn, until the losses that it returns settle."""
    least, waited, turn = np.inf, 0, 0
    while waited < settings.patience:
        for loss in go(turn):
            least, waited = (loss, 0) if loss < least - settings.settled else (least, waited + 1)
        turn += 1


def _bucket_type(settings: Settings) -> np.dtype:
    return np.min_scalar_type(settings.buckets - 1)


def _in_shards(labelled: DataFrame, shards: int, settings: Settings) -> DataFrame:
    """One row for each shard of the labelled documents: word buckets, words in each text, labels."""
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("label", "ascending")])  # the same order in every run
        found, sizes = [], []
        for _, texts in tb.text_slices(table.to_batches()):
            words, first = word_buckets(texts, settings.buckets)
            found.append(words.astype(_bucket_type(settings)).tobytes())
            sizes.append(np.diff(first).astype(np.int64).tobytes())
        labels = table.column("label").to_numpy().astype(np.int64).tobytes()
        return pa.table([table.column("shard")[:1], *(pa.array([v], pa.binary()) for v in (b"".join(found), b"".join(sizes), labels))],
                        ["shard", "words", "sizes", "labels"])

    dealt = labelled.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)))
    return (dealt.groupBy("shard").applyInArrow(pack, "shard long, words binary, sizes binary, labels binary")
                 .repartitionByRange(shards, "shard"))


def train_network(labelled: DataFrame, settings: Settings = Settings()) -> PhraseNetwork:
    """Train on the whole ``text`` and ``label`` (0 or 1) of every row.

    Both labels weigh alike. Without documents of both the network stays as
    it began. The driver holds the network only.
    """
    network = PhraseNetwork(settings)
    known = labelled.select("doc_id", "text", F.col("label").cast("long").alias("label")).filter("text is not null and label in (0, 1)")
    found = {r.label: r for r in known.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).collect()}
    if len(found) < 2:
        return network
    weight = np.array([(found[0].n + found[1].n) / 2 / found[label].n for label in (0, 1)])
    n = 1 + (found[0].size + found[1].size) // settings.shard_bytes
    shards = _in_shards(known, n, settings).persist()
    seen = np.full_like(network.values, 1e-3)

    def go(turn: int) -> list[float]:
        def learn(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                mine, squares = PhraseNetwork(settings, network.values.copy()), seen.copy()
                words = np.frombuffer(row["words"], _bucket_type(settings)).reshape(-1, 2)
                first = np.concatenate(([0], np.cumsum(np.frombuffer(row["sizes"], np.int64))))
                labels, losses = np.frombuffer(row["labels"], np.int64), []

                def once(turn: int) -> list[float]:
                    rng = np.random.default_rng((settings.seed, turn, row["shard"]))
                    losses.append(mine.learn(words, first, labels, weight, squares, rng))
                    return losses[-1:]

                if n == 1:  # nothing to average with other shards
                    _until_settled(settings, once)
                else:
                    for k in range(settings.passes):
                        once(turn * settings.passes + k)
                moved = np.flatnonzero((mine.values != network.values) | (squares != seen))
                places = np.concatenate((moved, -1 - np.arange(len(losses)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places), pa.array(np.append(mine.values[moved], losses).astype(np.float32)),
                     pa.array(np.append(squares[moved], np.zeros(len(losses))).astype(np.float32))], ["place", "value", "seen"])

        # what only some shards have met is averaged over those; losses have places below 0
        changed = (shards.select("shard", "words", "sizes", "labels").mapInArrow(learn, "place int, value float, seen float")
                         .groupBy("place").agg(F.avg("value").alias("value"), F.avg("seen").alias("seen")).toArrow())
        place, value, squares = (changed.column(c).to_numpy() for c in ("place", "value", "seen"))
        moved = place >= 0
        network.values[place[moved]], seen[place[moved]] = value[moved], squares[moved]
        return value[~moved][np.argsort(-place[~moved])].tolist()

    if n == 1:
        go(0)
    else:
        _until_settled(settings, go)
    shards.unpersist()
    return network


def score_toxicity(docs: DataFrame, network: PhraseNetwork) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    Whole texts are read, whatever their length. Null and empty texts get
    the score of a text without any telling phrase. A column ``score`` of
    ``docs`` is replaced.
    """
    carried = docs.drop("score")

    def score(batches):
        tables = network.tables()
        for batch, texts in tb.text_slices(batches):
            found = network.scores(*word_buckets(texts, network.settings.buckets), tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "score"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema]
    return carried.mapInArrow(score, ", ".join(columns + ["score double"]))


def language_thresholds(scored: DataFrame, precision: float = 0.95, least: int = 20) -> DataFrame:
    """``(lang, threshold)``: the lowest score above which ``precision`` of the
    labelled documents of a language are toxic.

    ``scored`` has ``lang, score, label``. Scores count by hundredths;
    languages with fewer than ``least`` toxic documents use 0.7.
    """
    bins = (scored.filter("label is not null").groupBy("lang", F.floor(F.col("score") * 100).alias("bin"))
                  .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
    above = Window.partitionBy("lang").orderBy(F.desc("bin"))
    ranked = bins.withColumns({"toxic": F.sum("toxic").over(above), "n": F.sum("n").over(above)})
    return ranked.groupBy("lang").agg(
        F.when(F.max("toxic") >= least, F.min(F.when(F.col("toxic") >= precision * F.col("n"), F.col("bin") / 100)))
         .alias("threshold")).withColumn("threshold", F.coalesce("threshold", F.lit(0.7)))
