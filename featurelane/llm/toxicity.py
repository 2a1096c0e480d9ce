"""Toxicity scores from a logistic regression trained with FTRL-proximal.

Features are the hashed words, neighbouring word pairs and pairs with one word
between them that occur in a text, each counted once. The first letters of a long
word count as a word too, so that its inflected forms share what is learned.
Training keeps a learning rate per coordinate and an L1 penalty, so that few
weights differ from zero: the model is a short list of (feature, weight), small
enough to broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelane.llm.tables import schema_with, weight_of
from featurelane.llm.words import PUNCTUATION, pair_hashes, small_batches, word_hashes

FEATURE_BITS = 22
STEM_LETTERS = (5, 7)       # beginnings of words that count as words


def _occurrences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature and row of every word, word beginning, word pair and skip pair of a string column."""
    h, rows = word_hashes(column, PUNCTUATION)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    parts = [(h, owner)] + [(word_hashes(column, PUNCTUATION, letters)[0], owner) for letters in STEM_LETTERS]
    parts += [pair_hashes(h, rows, gap) for gap in (1, 2) if len(h) > gap]
    features = np.concatenate([p[0] for p in parts]) >> np.uint64(64 - FEATURE_BITS)
    return features.astype(np.int64), np.concatenate([p[1] for p in parts])


def _featurised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        features, owner = _occurrences(batch.column("text"))
        both = np.unique(owner << FEATURE_BITS | features)
        bounds = np.searchsorted(both >> FEATURE_BITS, np.arange(len(batch) + 1))
        values = pa.array((both & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
        yield pa.record_batch({"label": batch.column("label"), "weight": batch.column("weight"),
                               "features": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)})


@dataclass(frozen=True)
class ToxicityModel:
    """Bias and the features whose weight isn't zero."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of the toxic label for each row."""
        dense = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        dense[self.features] = self.weights
        return self._scores(column, dense)

    def _scores(self, column: pa.Array, dense: np.ndarray) -> np.ndarray:
        features, owner = _occurrences(column)
        found = np.flatnonzero(dense[features])
        both = np.unique(owner[found] << FEATURE_BITS | features[found])
        total = np.bincount(both >> FEATURE_BITS, dense[both & ((1 << FEATURE_BITS) - 1)], len(column))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -35, 35)))


def ftrl(rows: list[np.ndarray], labels: np.ndarray, ratio: float, passes: int = 6, alpha: float = 0.3,
         beta: float = 1.0, l1: float = 16.0, l2: float = 1.0) -> ToxicityModel:
    """Train on rows of distinct features, one after another, in a fixed random order.

    ``ratio`` is the number of other documents for each toxic one where the rows were
    drawn. Toxic examples weigh more where they are rare, by the root of that ratio, and
    less where they were drawn more often than others, so that a score means the same
    however many rows were drawn of each label.
    """
    toxic_weight = (labels == 0).sum() / max((labels == 1).sum(), 1) / np.sqrt(ratio)
    z = np.zeros((1 << FEATURE_BITS) + 1)
    n = np.zeros_like(z)
    bias = 1 << FEATURE_BITS

    def weights(z: np.ndarray, root: np.ndarray, least: float = l1) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - least, 0) / ((beta + root) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            i = np.append(rows[k], bias)
            z_i, n_i = z[i], n[i]
            root = np.sqrt(n_i)
            w = weights(z_i, root)
            w[-1:] = weights(z_i[-1:], root[-1:], 0.0)      # the bias has no penalty
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            g *= toxic_weight if labels[k] else 1.0
            n_i += g * g
            z[i] = z_i + (g - (np.sqrt(n_i) - root) / alpha * w)
            n[i] = n_i
    touched = np.flatnonzero(np.abs(z[:-1]) > l1)
    return ToxicityModel(float(weights(z[-1:], np.sqrt(n[-1:]), 0.0)[0]), touched,
                         weights(z[touched], np.sqrt(n[touched])).astype(np.float32))


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``labelled`` (text, label), a bounded sample with labels 0 and 1.

    A column ``weight`` says how many documents a row stands for; without it each stands
    for one. Rows without a label or text are left out. Without rows of both labels the model
    has no weights and gives every text nearly 1 or, without a toxic example, nearly 0.
    """
    sample = labelled.where("label in (0, 1) and text is not null").select(
        "text", F.col("label").cast("int"), weight_of(labelled).alias("weight"))
    found = sample.mapInArrow(_featurised, "label int, weight double, features array<int>").toArrow()
    features = [x.values.to_numpy() for x in found.column("features")]
    order = sorted(range(len(features)), key=lambda k: zlib.crc32(features[k].tobytes()))
    labels = found.column("label").to_numpy()
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(20.0 if labels.any() else -20.0, np.zeros(0, np.int64), np.zeros(0, np.float32))
    weight = found.column("weight").to_numpy()
    ratio = weight[labels == 0].sum() / weight[labels == 1].sum()
    return ftrl([features[k] for k in order], labels[order], ratio)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity``, from 0 to 1, of each whole text.

    An empty or null text gets the score of a text without any known feature.
    A column already named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        dense = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        dense[model.features] = model.weights
        for batch in small_batches(batches):
            yield batch.append_column("toxicity", pa.array(model._scores(batch.column("text"), dense)))

    return docs.mapInArrow(score, schema_with(docs, "toxicity double"))
