"""Toxicity scores from logistic regression over hashed word n-grams, trained by FTRL-proximal.

A text's features are its distinct words, word pairs and pairs that skip a word, hashed to FEATURES places. Training
sets a rate for each feature and drives most weights to exactly zero, so the model is a short list of weights that
every task gets a copy of.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import mix, slices, text_bytes, word_hashes

FEATURES = 1 << 20
SAMPLE_ROWS = 20_000  # labelled documents that a model is fitted on, at most


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The place of every word, pair and skip pair of every text, and the number of the text it is from."""
    data, offsets = text_bytes(texts)
    words, bounds = word_hashes(data, offsets, marks=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    places, owners = [words], [owner]
    for gap in (1, 2):
        same = np.flatnonzero(owner[gap:] == owner[:-gap]) if len(owner) > gap else np.zeros(0, np.int64)
        places.append(mix(words[same] * np.uint64(2 * gap + 1) ^ words[same + gap]))
        owners.append(owner[same])
    return (np.concatenate(places) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(owners)


@dataclass
class Model:
    """The features with a weight, in order, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float
    fitted: bool = True  # false if there was no labelled text to learn from

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic. A null text or one without words gets the bias's."""
        place, owner = features(texts)
        dense = np.zeros(FEATURES, np.float32)
        dense[self.places] = self.weights
        hit = np.flatnonzero(dense[place])
        hit = hit[np.unique(owner[hit] * FEATURES + place[hit], return_index=True)[1]]
        total = self.bias + np.bincount(owner[hit], dense[place[hit]], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def ftrl(rows: list[tuple[np.ndarray, int]], epochs: int = 2, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> Model:
    """Fit a model to (features, label) rows, one after the other. The bias is the last coordinate and has no L1.

    Toxic rows are few, so each counts for the square root of the number of clean rows to a toxic one.
    """
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    penalty = np.full(FEATURES + 1, l1)
    penalty[-1] = 0

    def weight(i: np.ndarray) -> np.ndarray:
        over = np.maximum(np.abs(z[i]) - penalty[i], 0)
        return -np.sign(z[i]) * over / ((beta + np.sqrt(n[i])) / alpha + l2)

    toxic = sum(label for _, label in rows)
    importance = (1.0, max(1.0, (len(rows) - toxic) / max(toxic, 1)) ** 0.5)
    for _ in range(epochs):
        for places, label in rows:
            i = np.append(places, FEATURES)
            w = weight(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -500, 500))) - label
            g *= importance[label]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weight(np.arange(FEATURES + 1))
    kept = np.flatnonzero(w[:-1])
    return Model(kept, w[kept].astype(np.float32), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit a model to the texts of ``docs`` that ``labels`` (doc_id, toxic) covers.

    At most ``sample_rows`` of these labels are used, those whose doc_id hashes lowest. Features are made where the documents
    lie, and one task fits the model to them. Null labels don't count. Without any label every score is one half.
    """
    sample = labels.filter("toxic is not null").select("doc_id", (F.col("toxic") != 0).cast("int").alias("toxic"))
    sample = sample.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = F.broadcast(sample.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_rows))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                place, owner = features(rows.column("text"))
                own, place = np.divmod(np.unique(owner * FEATURES + place), FEATURES)
                cuts = np.searchsorted(own, np.arange(rows.num_rows + 1))
                data = [place[a:b].astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.record_batch([rows.column("doc_id"), rows.column("toxic"), pa.array(data, pa.binary())], ["doc_id", "toxic", "places"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(p.as_buffer(), "<i4"), t) for b in batches for p, t in zip(b.column("places"), b.column("toxic").to_pylist(), strict=True)]
        model = ftrl(rows)
        yield pa.record_batch([pa.array([model.places.tobytes()]), pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["places", "weights", "bias"])

    labelled = docs.select("doc_id", "text").join(sample, "doc_id")
    rows = labelled.mapInArrow(prepare, "doc_id long, toxic int, places binary")
    fitted = (rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "toxic", F.crc32("places"))
              .mapInArrow(fit, "places binary, weights binary, bias double").first())
    if fitted is None:
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0, fitted=False)
    return Model(np.frombuffer(fitted.places, np.int64), np.frombuffer(fitted.weights, np.float32), fitted.bias)


def toxicity(model: Model, text: str = "text") -> Column:
    """The score of a text column under a model, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(rows.column(0)) for rows in slices(pa.record_batch([texts], ["text"]))]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.col(text))
