"""Score documents by how well each word fits its neighbours on both sides.

A small network sees a window of words around a masked one and predicts it. It
is trained on every document: tasks run gradient descent on their own share
and their weights are averaged. Rare words share output classes; each gets its
class's probability times its part of the class's occurrences, from a table of
all words. A document's score is the sum of the conditional log-probabilities
of all its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays
from loglens.session import checkpoint_root

#: Output classes: the most frequent words have one each, all others share the rest by hash.
CLASSES, FREQUENT = 256, 192
REACH, WIDTH = 3, 24
ROUNDS, MASKED = 2, 0.15
#: About so many of the most frequent words are counted in every task; Spark joins the counts of all others.
HELD = 1 << 16
_PARTS = 16


def _padded(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes with REACH times CLASSES around every text, and where each word stands there."""
    at = np.arange(len(classes)) + REACH * np.repeat(np.arange(1, len(first)), np.diff(first))
    out = np.full(len(classes) + REACH * len(first), CLASSES)
    out[at] = classes
    return out, at


def _contexts(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The classes of the REACH words on either side of each position; CLASSES beyond the text."""
    return padded[at[:, None] + np.array([s for s in range(-REACH, REACH + 1) if s])]


class Network:
    """Embeddings for each place in the window, one hidden layer and a softmax over the classes."""

    def __init__(self, weights: np.ndarray | None = None):
        rows = 2 * REACH * (CLASSES + 1)
        if weights is None:
            rng = np.random.default_rng(7)
            weights = np.concatenate([rng.normal(0, 0.1, rows * WIDTH + CLASSES * WIDTH), np.zeros(CLASSES)])
        self.weights = weights.astype(np.float32)
        self.inputs = self.weights[:rows * WIDTH].reshape(rows, WIDTH)
        self.outputs = self.weights[rows * WIDTH:-CLASSES].reshape(CLASSES, WIDTH)
        self.bias = self.weights[-CLASSES:]
        self.moved = np.full(len(self.weights), 1e-7, np.float32)

    def forward(self, context: np.ndarray):
        rows = context + np.arange(2 * REACH) * (CLASSES + 1)
        hidden = np.tanh(sum(self.inputs[rows[:, k]] for k in range(2 * REACH)))
        scores = hidden @ self.outputs.T + self.bias
        scores -= scores.max(1, keepdims=True)
        likely = np.exp(scores)
        total = likely.sum(1)
        return rows, hidden, scores, likely, total

    def log_probability(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        _, _, scores, _, total = self.forward(context)
        return scores[np.arange(len(target)), target] - np.log(total)

    def train(self, context: np.ndarray, target: np.ndarray, rate: float = 0.05) -> None:
        """One adaptive gradient step on a batch."""
        rows, hidden, _, error, total = self.forward(context)
        error /= total[:, None]
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ self.outputs) * (1 - hidden * hidden)
        inputs = np.stack([np.bincount(rows.ravel(), np.repeat(back[:, k], 2 * REACH), len(self.inputs))
                           for k in range(WIDTH)], 1)
        slope = np.concatenate([inputs.ravel(), (error.T @ hidden).ravel(), error.sum(0)]).astype(np.float32)
        self.moved += slope * slope
        self.weights -= rate * slope / np.sqrt(self.moved)


def _summed(texts: DataFrame, produce) -> np.ndarray | None:
    """Add up one array a task; the parts of the arrays are added in different tasks."""
    def spread(batches):
        total = produce(batches)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), arrays.packed(
            np.array_split(total.astype(np.float64), _PARTS))], ["part", "total"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer()) for x in table["total"])
        return pa.table({"part": table["part"].combine_chunks()[:1], "total": arrays.packed([total])})

    rows = (texts.mapInArrow(spread, "part int, total binary").groupBy("part")
            .applyInArrow(add, "part int, total binary").collect())
    return np.concatenate([np.frombuffer(r.total) for r in sorted(rows, key=lambda r: r.part)]) if rows else None


def _words(batch):
    data, offsets = arrays.text_bytes(batch["text"])
    for a, b in arrays.slices(offsets):
        hashes, first, _, _ = arrays.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True)
        yield a, b, hashes, first


def _class_of(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.where(arrays.member(hashes, frequent), np.searchsorted(frequent, hashes),
                    FREQUENT + hashes.view(np.int64) % (CLASSES - FREQUENT))


class Model(NamedTuple):
    """Network weights and word counts; ``counts`` has every word of the corpus: (word, times)."""

    frequent: np.ndarray
    weights: np.ndarray
    held: np.ndarray
    held_times: np.ndarray
    class_times: np.ndarray
    counts: DataFrame


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, times) of every distinct word, by its 64-bit hash."""
    def count(batches):
        for batch in batches:
            found = [hashes for _, _, hashes, _ in _words(batch)]
            words, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    return texts.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _most_frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """About HELD of the most frequent words, in ascending order, and how often they occur."""
    level = F.floor(F.log2("times") * 8)
    room, chosen = HELD, F.lit(False)
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        # Hashes are even, so a bound on them takes the part of a level that still has room.
        bound = min(2**63 - 1, int(room / r["count"] * 2**64) - 2**63)
        chosen = chosen | ((level == r.level) & (F.col("word") <= bound))
        room -= r["count"]
        if room <= 0:
            break
    rows = counts.where(chosen).toArrow()
    words, times = rows["word"].to_numpy().view(np.uint64), rows["times"].to_numpy()
    order = np.argsort(words)
    return words[order], times[order]


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Learn from all texts; null texts count as empty."""
    texts = arrays.small_batches(docs).select(F.col(text_col).alias("text"))
    checkpoint_root(docs.sparkSession)
    counts = word_counts(texts).checkpoint()
    held, times = _most_frequent(counts)
    top = np.argsort(-times, kind="stable")[:FREQUENT]
    frequent = np.sort(held[top])
    class_times = np.zeros(CLASSES)
    shared = F.pmod("word", F.lit(CLASSES - FREQUENT)).alias("place")
    for r in counts.groupBy(shared).agg(F.sum("times").alias("times")).collect():
        class_times[FREQUENT + r.place] = r.times
    np.subtract.at(class_times, _class_of(frequent[:0], held[top]), times[top])
    weights = Network().weights
    for turn in range(ROUNDS):
        def learn(batches, weights=weights, turn=turn):
            network, seen = Network(weights.copy()), 0
            for batch in batches:
                for _, _, hashes, first in _words(batch):
                    classes = _class_of(frequent, hashes)
                    padded, place = _padded(classes, first)
                    draw = arrays.mix(hashes + np.arange(len(hashes), dtype=np.uint64) * np.uint64(977 + turn))
                    at = np.flatnonzero(draw < np.uint64(int(MASKED * 2**64)))
                    for low in range(0, len(at), 256):
                        part = at[low:low + 256]
                        network.train(_contexts(padded, place[part]), classes[part])
                        seen += len(part)
            return np.append(network.weights * float(seen), seen)

        total = _summed(texts, learn)
        if total is None or not total[-1]:
            break
        weights = (total[:-1] / total[-1]).astype(np.float32)
    return Model(frequent, weights, held, times, class_times, counts)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, log_likelihood, per_word) of every document; a text without words has 0, 0 and null.

    A word that the model has not seen counts as if it had occurred once.
    """
    frequent, weights, held, held_times, class_times, counts = model
    gains, losses = np.log(held_times), np.log(class_times + 1)  # one more for words not seen
    losses[:FREQUENT] = 0

    def apply(batches):
        network = Network(weights)
        for batch in batches:
            rows, rare = batch["row"].to_numpy(), [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            sums, sizes = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for a, b, hashes, first in _words(batch):
                classes = _class_of(frequent, hashes)
                padded, place = _padded(classes, first)
                fit = np.zeros(len(classes) + 1)
                for low in range(0, len(classes), 4096):
                    part = slice(low, low + 4096)
                    fit[1:][part] = network.log_probability(_contexts(padded, place[part]), classes[part])
                fit[1:] -= losses[classes]
                shared = np.flatnonzero(classes >= FREQUENT)
                known = arrays.member(hashes[shared], held)
                fit[1 + shared[known]] += gains[np.searchsorted(held, hashes[shared[known]])]
                rare.append((np.repeat(rows[a:b], np.diff(first))[shared[~known]], hashes[shared[~known]]))
                total = np.cumsum(fit)
                sums[a:b], sizes[a:b] = total[first[1:]] - total[first[:-1]], np.diff(first)
            # A document's own row goes to any place in the join; its word is not looked at.
            own = arrays.mix(rows.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["id"], pa.array(sizes), pa.array(sums),
                                              pa.array(own)], names)
            of, words = (np.concatenate(x) for x in zip(*rare))
            none = pa.nulls(len(of), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(of), none, none, pa.array(np.zeros(len(of))),
                                              pa.array(words.view(np.int64))], names)

    names = ["row", "id", "n_words", "fit", "word"]
    gain = F.expr("if(n_words is null and times is not null, ln(times), 0)")
    return (arrays.small_batches(docs)
            .select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                    F.col(text_col).alias("text"))
            .mapInArrow(apply, "row long, id long, n_words long, fit double, word long")
            .join(counts.where("times > 1"), "word", "left")
            .groupBy("row").agg(F.max("id").alias("id"), F.sum("n_words").alias("n_words"),
                                F.sum(F.col("fit") + gain).alias("log_likelihood")).drop("row")
            .withColumn("per_word", F.expr("log_likelihood / nullif(n_words, 0)")))


def document_likelihoods(spark, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of all ``documents`` under a network trained on them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score(docs, train(docs)).withColumnRenamed("id", "doc_id")
