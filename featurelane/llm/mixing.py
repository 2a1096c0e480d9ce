"""Mixing documents so that domains reach target shares of the tokens.

A document may belong to several domains: a classifier trained on labelled texts gives
each its posterior, averaged over blocks of the text. The rates at which documents enter
the mixture are the nonnegative rates that bring the expected tokens of every domain
closest to its target, found by projected gradient steps. Documents with equal posteriors
get equal rates, so the steps run on the tokens summed by posterior.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelane.llm.tables import saved, schema_with, spread_hash
from featurelane.llm.words import small_batches, text_buffers, word_spans

BLOCK = 512         # bytes of text classified at once
SLICE = 4096        # blocks whose bytes are weighed together, so that long texts need no more memory
STEPS = 32          # posteriors are rounded to multiples of 1 / STEPS
PAIRS = 1 << 16

log = logging.getLogger(__name__)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    return lower[:-1].astype(np.int32) << 8 | lower[1:]


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte-pair counts of each label, one row per label and batch."""
    for batch in small_batches(batches):
        labels = np.array(batch.column("label").to_pylist(), dtype=object)
        data, bounds = text_buffers(batch.column("text"))
        found = sorted(set(labels.tolist()))
        counts = [sum(np.bincount(_byte_pairs(data[bounds[k]:bounds[k + 1]]), minlength=PAIRS)
                      for k in np.flatnonzero(labels == label) if bounds[k + 1] - bounds[k] > 1) + np.zeros(PAIRS, int)
                  for label in found]
        yield pa.record_batch({"label": pa.array(found, pa.string()), "counts": pa.array(
            [c.astype(np.int64).tolist() for c in counts], pa.list_(pa.int64()))})


@dataclass(frozen=True)
class DomainModel:
    """Log-probability of each byte pair in each domain."""

    domains: tuple[str, ...]
    weights: np.ndarray


def train_domains(labelled: DataFrame) -> DomainModel:
    """Learn domains from ``labelled`` (text, label), a bounded sample; rows without a label are left out."""
    rows = labelled.where("label is not null").select("text", F.col("label").cast("string"))
    found: dict[str, np.ndarray] = {}
    for row in rows.mapInArrow(_pair_counts, "label string, counts array<long>").toLocalIterator():
        found[row["label"]] = found.get(row["label"], 0) + np.array(row["counts"])
    domains = tuple(sorted(found))
    counts = np.array([found[d] for d in domains], dtype=float).reshape(-1, PAIRS) + 0.5
    return DomainModel(domains, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


def _posteriors(model: DomainModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean posterior of each row's blocks; equal shares for rows of under two bytes."""
    owner_bounds = np.maximum(np.diff(bounds) - 1, 0)
    blocks = -(-owner_bounds // BLOCK)
    owner = np.repeat(np.arange(len(blocks)), blocks)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    out = np.full((len(blocks), len(model.domains)), 1 / max(1, len(model.domains)))
    if len(owner):
        start = bounds[:-1][owner] + place * BLOCK
        end = np.minimum(start + BLOCK, bounds[1:][owner] - 1)
        likely = np.empty((len(owner), len(model.domains)))
        for k in range(0, len(owner), SLICE):
            one, low, high = slice(k, k + SLICE), start[k], end[k:k + SLICE][-1]
            sums = np.zeros((high - low + 1, len(model.domains)))
            np.cumsum(model.weights[_byte_pairs(data[low:high + 1])], axis=0, dtype=float, out=sums[1:])
            likely[one] = sums[end[one] - low] - sums[start[one] - low]
        likely = np.exp(likely - likely.max(axis=1, keepdims=True))
        likely *= ((end - start) / likely.sum(axis=1))[:, None]
        full = blocks > 0
        firsts = (np.cumsum(blocks) - blocks)[full]
        out[full] = np.add.reduceat(likely, firsts, axis=0) / owner_bounds[full][:, None]
    return out


def with_memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``docs`` with ``mix_words``, its words and an end mark, and ``mix_posterior``, whole numbers that sum to ``STEPS``."""
    docs = docs.drop("mix_words", "mix_posterior")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, bounds = text_buffers(batch.column("text"))
            words = np.diff(word_spans(data, bounds)[2]) + 1
            # Rounding the running sum keeps the total.
            steps = np.rint(np.cumsum(_posteriors(shared.value, data, bounds), axis=1) * STEPS).astype(np.int32)
            steps = np.diff(steps, axis=1, prepend=np.int32(0)).astype(np.int32)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * steps.shape[1]),
                                            pa.array(steps.ravel()))
            yield batch.append_column("mix_words", pa.array(words.astype(np.int64))).append_column("mix_posterior", flat)

    return docs.mapInArrow(classify, schema_with(docs, "mix_words long, mix_posterior array<int>"))


def smoothed_targets(tokens: np.ndarray, exponent: float) -> np.ndarray:
    """Target tokens by domain: shares raised to ``exponent``, so large that no domain has to shrink."""
    shares = np.where(tokens > 0, tokens, 1) ** exponent * (tokens > 0)
    return shares * (tokens[shares > 0] / shares[shares > 0]).max() if (shares > 0).any() else shares


@dataclass(frozen=True)
class Mixture:
    """Steps of the descent; replaying them gives the rate of any posterior.

    ``miss`` is how far the worst domain stays from its target, as a share of its own tokens.
    """

    steps: tuple[tuple[float, ...], ...]
    miss: float = 0.0

    def rate(self, posterior: Column) -> Column:
        """The rate of documents with this posterior."""
        if not self.steps:
            return F.lit(1.0)
        history = F.array(*[F.array(*[F.lit(v) for v in step]) for step in self.steps])

        def move(rate: Column, step: Column) -> Column:
            pushed = F.aggregate(F.zip_with(posterior, step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x)
            return F.greatest(rate - pushed / STEPS, F.lit(0.0))
        return F.aggregate(history, F.lit(1.0), move)


def fit_rates(memberships: DataFrame, domains: int, exponent: float | None = None,
              targets: list[float] | None = None, tolerance: float = 1e-4, max_steps: int = 60) -> Mixture:
    """Fit rates to ``memberships`` (mix_words, mix_posterior) by projected gradient descent.

    ``targets`` are tokens by domain, in order of name; without them the domains' own
    tokens are smoothed by ``exponent``. The sum of squared relative misses falls with
    each step of length one, because the gradient averages misses over posteriors. Targets
    that no rates can reach, or not within ``max_steps``, are logged as a warning.
    """
    cells = saved(memberships.groupBy("mix_posterior").agg(F.sum("mix_words").cast("double").alias("tokens")))

    def totals(rate: Column) -> np.ndarray:
        row = cells.withColumn("held", rate * F.col("tokens") / STEPS).agg(*[
            F.sum(F.col("held") * F.col("mix_posterior")[d]) for d in range(domains)]).first()
        return np.array([v or 0.0 for v in row])

    own = totals(F.lit(1.0))
    target = smoothed_targets(own, exponent or 1.0) if targets is None else np.array(targets, dtype=float)
    present = own > 0
    steps: list[tuple[float, ...]] = []
    now = own
    while True:
        miss = np.where(present, (now - target) / np.where(present, own, 1), 0.0)
        worst = float(np.abs(miss).max(initial=0))
        if worst < tolerance or len(steps) == max_steps:
            break
        steps.append(tuple(miss.tolist()))
        now = totals(Mixture(tuple(steps)).rate(F.col("mix_posterior")))
    if worst >= max(tolerance, 0.01):
        log.warning("after %d steps a domain is still %.1f %% of its tokens away from its target", len(steps), 100 * worst)
    return Mixture(tuple(steps), worst)


def with_rates(docs: DataFrame, labelled: DataFrame, exponent: float | None = 0.7,
               targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with mix_words, mix_posterior, ``mix_rate`` and ``mix_copies``.

    ``labelled`` (text, label) is a bounded sample naming the domain of each text.
    ``targets`` gives tokens by domain; a domain without one gets none. Without targets the
    shares are smoothed by ``exponent``. ``mix_copies`` is the rate rounded up or down by a
    hash of doc_id and text, so that the expected number of copies is the rate. Without
    labelled texts every rate is 1. Columns with the new names are replaced.
    """
    docs = docs.drop("mix_rate", "mix_copies")
    model = train_domains(labelled)
    members = with_memberships(docs, model)
    if not model.domains:
        mixture = Mixture(())
    else:
        narrow = saved(with_memberships(docs.select("text"), model).drop("text")
                       .groupBy("mix_posterior").agg(F.sum("mix_words").alias("mix_words")))
        wanted = None if targets is None else [float(targets.get(d, 0)) for d in model.domains]
        mixture = fit_rates(narrow, len(model.domains), exponent, wanted)
    chance = spread_hash("doc_id", "text")
    # A rate a hair off a whole number comes from stopping the descent, not from the targets.
    rate = F.round(mixture.rate(F.col("mix_posterior")), 2)
    return (members.withColumn("mix_rate", rate)
            .withColumn("mix_copies", (F.floor("mix_rate") + (chance < F.col("mix_rate") % 1).cast("int")).cast("int")))


def mixed(rated: DataFrame) -> DataFrame:
    """Each row of ``rated`` as often as its ``mix_copies`` say, without the mixing columns."""
    return (rated.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies"))))
            .drop("mix_copy", "mix_copies", "mix_rate", "mix_words", "mix_posterior"))
