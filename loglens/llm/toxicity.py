"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores the log of how much likelier it is in toxic than in other
labelled documents, smoothed by a Dirichlet prior in proportion to the whole
corpus. The best segments of a text are found in one scan. Chance alone
produces high segments in long texts, following an extreme-value law; what
exceeds it decides the document's probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import arrays

#: Words share places of the fixed-size score table by hash.
BITS = 20
#: Labelled documents used for fitting, chosen by hash; counts of the corpus cover all documents.
MAX_LABELS = 50_000
#: Lengths in bytes of the word beginnings that are scored beside whole words.
STEMS = (6, 8, 10)
EULER = 0.5772


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the extreme-value law of the best chance segment, and the logistic calibration."""
    scores: np.ndarray
    rate: float
    log_k: float
    weights: np.ndarray

    def probability(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        return _chance(evidence(self.rate, self.log_k, best, words) @ self.weights)


def evidence(rate: float, log_k: float, best: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the calibration weighs: how far the best segment exceeds chance, in steps, and the length."""
    length = np.log(np.maximum(words, 1))
    excess = rate * best - log_k - length
    return np.stack([excess, *[np.minimum(excess, step) for step in (-2, 1, 4, 8)], length, np.ones(len(best))], 1)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def segments(scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The best segment of every rise: (document, start, end, score), in text order.

    A rise begins where the running total leaves its lowest value so far and
    ends where it falls back to it; ``first`` has the first word of each
    document.
    """
    if not len(scores):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, float))
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.cumsum(scores)
    before = total - scores
    drop = (np.abs(scores).sum() + 1.0) * doc  # every document starts below all earlier ones
    height = np.maximum(total - drop - np.minimum.accumulate(before - drop), 0)
    up = height > 1e-9
    begins = np.flatnonzero(up & np.append(True, ~up[:-1] | (doc[1:] != doc[:-1])))
    if not len(begins):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, float))
    rise = np.cumsum(np.isin(np.arange(len(up)), begins, assume_unique=True)) - 1
    inside = np.flatnonzero(up)
    edges = np.searchsorted(rise[inside], np.arange(len(begins)))
    best = np.maximum.reduceat(height[inside], edges)
    top = inside[height[inside] >= best[rise[inside]]]
    end = top[np.unique(rise[top], return_index=True)[1]] + 1
    return doc[begins], begins, end, best


def significant_segments(scores: np.ndarray, first: np.ndarray, least: np.ndarray):
    """All disjoint segments that score at least ``least`` of their document, found by scanning again behind each."""
    scores, found = scores.copy(), []
    while True:
        doc, start, end, best = segments(scores, first)
        good = best >= least[doc]
        if not good.any():
            return found
        for d, a, b, s in zip(doc[good], start[good], end[good], best[good]):
            found.append((int(d), int(a), int(b), float(s)))
            scores[a:b] = -1e3


def _best(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    doc, _, _, best = segments(scores, first)
    out = np.zeros(len(first) - 1)
    np.maximum.at(out, doc, best)
    return out


def _word_lists(column):
    """Tokens by slices of a text column: (first row, last row, places, first token of each, byte ranges in the text).

    The tokens are the lower-cased words and, behind each, its beginnings of
    STEMS bytes, so that unseen forms of a word score as well.
    """
    data, offsets = arrays.text_bytes(column)
    for a, b in arrays.slices(offsets):
        part, edges = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        hashes, _, start, end = arrays.words(part, edges, lower=True, bare=True)
        longer = [np.flatnonzero(end - start > stem) for stem in STEMS]
        begins = np.concatenate([start, *[start[w] for w in longer]])
        order = np.argsort(begins, kind="stable")
        hashes = np.concatenate([hashes, *[arrays.span_hashes(part, start[w], start[w] + stem, lower=True)
                                           ^ np.uint64(stem << 56) for stem, w in zip(STEMS, longer)]])[order]
        begins, ends = begins[order], np.concatenate([end, *[end[w] for w in longer]])[order]
        first = np.searchsorted(begins, edges)
        shift = np.repeat(edges[:-1], np.diff(first))
        yield a, b, _places(hashes), first, begins - shift, ends - shift


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learn word scores and their calibration from labels of 0 and 1.

    Labels are joined by id; null ones are ignored, and so are those beyond
    MAX_LABELS. A quarter of them calibrates the scores learnt from the rest.
    Without labels of both kinds, the model gives every text the same
    probability.
    """
    rows = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("y")).dropna()
            .orderBy(F.xxhash64("id"), "id", "y").limit(MAX_LABELS).toPandas().drop_duplicates("id").sort_values("id"))
    ids, toxic = rows["id"].to_numpy(np.int64), rows["y"].to_numpy() > 0
    held = (arrays.mix(ids.view(np.uint64)) & np.uint64(3)) == 0
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 1.0, 0.0, _constant(3.0 if toxic.any() else -3.0))
    places, parts = 1 << BITS, 64
    texts = arrays.small_batches(docs).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def which(batch):
        at = np.minimum(np.searchsorted(ids, np.asarray(batch["id"].fill_null(-1))), len(ids) - 1)
        return at, ids[at] == np.asarray(batch["id"].fill_null(-1))

    @arrays.tidy
    def count(batches):
        totals = np.zeros((3, places), np.int32)  # all, toxic, other
        for batch in batches:
            at, known = which(batch)
            row = np.where(known & ~held[at], np.where(toxic[at], 1, 2), 0)
            for a, b, place, first, _, _ in _word_lists(batch["text"]):
                kind = np.repeat(row[a:b], np.diff(first))
                totals[0] += np.bincount(place, minlength=places).astype(np.int32)
                for k in (1, 2):
                    np.add.at(totals[k], place[kind == k], 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), arrays.packed(
            [np.ascontiguousarray(p) for p in np.split(totals, parts, axis=1)])], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(3 * places // parts, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int32)
        return pa.table({"part": table["part"].combine_chunks()[:1], "counts": arrays.packed([total])})

    summed = (texts.mapInArrow(count, "part int, counts binary").groupBy("part")
              .applyInArrow(add, "part int, counts binary").collect())
    if not summed:
        return ToxicityModel(np.zeros(places, np.float32), 1.0, 0.0, _constant(0.0))
    everything, bad, other = np.concatenate(
        [np.frombuffer(r.counts, np.int64).reshape(3, -1) for r in sorted(summed, key=lambda r: r.part)], axis=1)
    scores, rate = word_scores(everything, bad, other)

    @arrays.tidy
    def measure(batches):
        for batch in batches:
            at, known = which(batch)
            keep = np.flatnonzero(known & held[at])
            out = [[], [], []]
            for a, b, place, first, _, _ in _word_lists(batch["text"].take(pa.array(keep))):
                out[0].append(toxic[at[keep[a:b]]].astype(np.int32))
                out[1].append(_best(scores[place], first))
                out[2].append(np.diff(first))
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(o)) for o in out], ["y", "best", "words"])

    sample = texts.mapInArrow(measure, "y int, best double, words long").toPandas()
    y, best, words = (sample[c].to_numpy() for c in ("y", "best", "words"))
    if not len(y):
        return ToxicityModel(scores, rate, 0.0, _constant(0.0))
    chance = rate * best - np.log(np.maximum(words, 1))
    log_k = float(chance[y == 0].mean()) - EULER if (y == 0).any() else 0.0
    return ToxicityModel(scores, rate, log_k, _logistic(evidence(rate, log_k, best, words), y))


def _constant(odds: float) -> np.ndarray:
    return np.array([0.0] * 6 + [odds])


def word_scores(everything: np.ndarray, toxic: np.ndarray, other: np.ndarray, prior: float = 2000.0):
    """Log-odds of every place, without those that chance explains, and the rate of their extreme-value law."""
    share = (everything + 0.01) / (everything + 0.01).sum()
    a, b = toxic + prior * share, other + prior * share
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    certain = np.abs(odds) / np.sqrt(1 / a + 1 / b)
    odds = np.where(certain > 3, odds, 0)
    share = b / b.sum()
    odds = odds - max(0.1, float((share * odds).sum()) + 0.1)  # chance texts must lose on the way
    low, high = 1e-3, 20.0
    for _ in range(60):  # the rate at which chance segments thin out: the mean of exp(rate * score) is 1
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * odds, 50))).sum() < 1 else (low, middle)
    return odds.astype(np.float32), low


def _logistic(features: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a lightly regularised logistic regression; the last feature is constant."""
    centre, scale = features.mean(0), features.std(0) + 1e-9
    centre[-1], scale[-1] = 0, 1
    design, weights = (features - centre) / scale, np.zeros(features.shape[1])
    for _ in range(50):
        p = _chance(design @ weights)
        slope = design.T @ (p - y) + penalty * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty * np.eye(len(weights)), slope)
        weights -= np.clip(step, -2, 2)
    weights = weights / scale
    weights[-1] -= (weights * centre).sum()
    return weights


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """(row, score, passages) of every document; ``row`` is a struct with all its columns.

    ``score`` is the probability that the document is toxic; ``passages``
    lists the byte ranges of significant segments with their scores. Null and
    empty texts score like a text without toxic words.
    """
    @arrays.tidy
    def apply(batches):
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            out, passages = [], [[] for _ in range(batch.num_rows)]
            for a, b, place, first, start, end in _word_lists(pc.struct_field(batch["row"], text_col)):
                scores = model.scores[place]
                words = np.diff(first)
                out.append(model.probability(_best(scores, first), words))
                least = (np.log(np.maximum(words, 1)) + model.log_k + 3) / model.rate
                for d, i, j, s in significant_segments(scores, first, least):
                    passages[a + d].append({"start": int(start[i]), "end": int(end[j - 1]), "score": s})
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(np.concatenate(out) if out else [], pa.float64()), pa.array(passages, kind)],
                ["row", "score", "passages"])

    rows = arrays.small_batches(docs).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(apply, f"row {rows.schema['row'].dataType.simpleString()}, score double, "
                                  "passages array<struct<start:long,end:long,score:double>>")


def held_out(id_col: str = "doc_id"):
    """One document in five, by the checksum of its id, whose label is never learnt."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark, data_dir: str) -> DataFrame:
    """The toxicity of all ``documents``, learnt from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return score(docs, fit(docs, labels)).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
