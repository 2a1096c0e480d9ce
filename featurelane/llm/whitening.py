"""Whitening of vectors of whole numbers, in which a repeated vector counts once.

Equal vectors are grouped first. Every further step goes over the distinct ones: exact
sums give the centre, products of centred vectors add up to the covariance, and its
eigenvectors turn each distinct vector into components without correlation and with
variance one. The rows get their components by a join on the vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelane.llm.matrices import lists, matrices
from featurelane.llm.tables import saved


def whole_parts(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * part) + offset`` of each part; null for a vector with a null or non-finite part."""
    parts = vector.cast("array<double>")
    usable = F.forall(parts, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(parts, lambda c: F.floor(c * float(scale)) + F.lit(offset).cast("long")))


def _exact(matrix: np.ndarray, times: int) -> np.ndarray:
    """``matrix`` as long integers, or as Python integers if ``times`` its largest part may not fit a long."""
    most = max(abs(int(matrix.max())), abs(int(matrix.min()))) if matrix.size else 0
    return matrix if most * times < 1 << 62 else matrix.astype(object)


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of each dimension over a batch, each vector times its weight."""
    for batch in batches:
        weight = batch.column("weight").to_numpy()
        for rows, x in matrices(batch.column("x")):
            sums = (_exact(x, int(weight[rows].sum())) * weight[rows][:, None]).sum(axis=0)
            yield pa.record_batch({"width": pa.array(np.full(len(sums), len(sums))), "place": pa.array(np.arange(len(sums))),
                                   "n": pa.array(np.full(len(sums), weight[rows].sum())),
                                   "total": pa.array([Decimal(int(s)) for s in sums], pa.decimal128(38, 0))})


def _covariances(vectors: DataFrame, column: str, centred: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Covariance of ``column`` for each vector length, centred before multiplying."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, weights = {}, {}
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            for rows, x in matrices(batch.column(column)):
                z = centred(x)
                tables[x.shape[1]] = tables.get(x.shape[1], 0) + (z * weight[rows][:, None]).T @ z
                weights[x.shape[1]] = weights.get(x.shape[1], 0) + weight[rows].sum()
        for width, table in tables.items():
            yield pa.record_batch({"width": pa.array(np.full(width * width, width)), "cell": pa.array(np.arange(width * width)),
                                   "n": pa.array(np.full(width * width, weights[width])), "total": pa.array(table.ravel())})
    found = {}
    added = (vectors.select(column, "weight").mapInArrow(run, "width long, cell long, n long, total double")
             .groupBy("width", "cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas())
    for width, cells in added.groupby("width"):
        cells = cells.sort_values("cell")
        found[width] = (cells["total"].to_numpy() / cells["n"].to_numpy()).reshape(width, width)
    return found


@dataclass(frozen=True)
class Centre:
    """Number of the vectors fitted on and their exact sums."""

    n: int
    sums: np.ndarray

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly."""
        return _exact(x, 2 * self.n) * self.n - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.apart(x) / self.n).astype(float)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        apart = self.apart(x)
        most = int(np.abs(apart).max())
        squares = ((apart if most * most * apart.shape[1] < 1 << 62 else apart.astype(object)) ** 2).sum(axis=1)
        return [int(s) if s < 1 << 63 else None for s in squares]


@dataclass(frozen=True)
class Whitening:
    """How vectors of one length are whitened: their centre, directions and eigenvalues."""

    centre: Centre
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    @classmethod
    def fitted(cls, centre: Centre, covariance: np.ndarray, components: int) -> Whitening:
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        varied = values > len(covariance) * np.finfo(float).eps * max(values[0], 0)
        return cls(centre, vectors[:, varied], values[varied], values[varied] / np.trace(covariance))

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ self.directions / np.sqrt(self.eigenvalues)


def fit_whitening(distinct: DataFrame, components: int) -> dict[int, Whitening]:
    """Learn from ``distinct`` (x, weight) how to whiten the vectors of each length."""
    added = (distinct.mapInArrow(_sums, "width long, place long, n long, total decimal(38,0)")
             .groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas())
    centres = {}
    for width, rows in added.groupby("width"):
        sums = np.array([int(s) for s in rows.sort_values("place")["total"]], dtype=object)
        small = max(map(abs, sums)) < 1 << 62
        centres[int(width)] = Centre(int(rows["n"].iloc[0]), sums.astype(np.int64) if small else sums)
    found = _covariances(distinct, "x", lambda x: centres[x.shape[1]].centred(x))
    return {width: Whitening.fitted(centre, found[width], components) for width, centre in centres.items()}


def _whiten(models: dict[int, Whitening]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in matrices(batch.column("x")):
                model, taken = models[x.shape[1]], pa.array(rows)
                yield pa.record_batch({
                    "x": batch.column("x").take(taken), "weight": batch.column("weight").take(taken),
                    "deviation": pa.array(model.centre.deviations(x), pa.int64()), "whitened": lists(model.whiten(x))})
    return run


def whiten_vectors(vectors: DataFrame, components: int = 16, count_copies: bool = False) -> DataFrame:
    """The first ``components`` whitened components of each row of ``vectors`` (vec_id, x array<long>).

    The fit takes each distinct vector once, or as often as it occurs with ``count_copies``.
    Returns for each row and component vec_id, component (from 1, by falling eigenvalue), n
    (vectors fitted on), deviation (sum over dimensions of (n * x - total)^2; null if too large
    for a long), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of the whitened vectors is from the identity, at
    most). Rows whose vector is null or empty or holds a null give no row, and neither do
    components without variance, so a table of equal vectors gives none. Vectors of different
    lengths are whitened apart. Repeated rows stay repeated; other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("x").cast("array<long>").alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda part: part.isNotNull()))
    weight = F.count("*") if count_copies else F.max(F.lit(1)).cast("long")
    distinct = saved(rows.groupBy("x").agg(weight.alias("weight")))
    models = fit_whitening(distinct, components)
    whitened = saved(distinct.mapInArrow(_whiten(models), "x array<long>, weight long, deviation long, whitened array<double>"))
    width = F.size("x")
    by_width = {}
    for row in (whitened.select(width.alias("width"), "weight", F.posexplode("whitened").alias("place", "part")).groupBy("width", "place")
                .agg((F.sum(F.col("part") * F.col("weight")) / F.sum("weight")).alias("mean")).orderBy("width", "place").collect()):
        by_width.setdefault(row["width"], []).append(row["mean"])
    facts = []
    for size, means in by_width.items():
        own = _covariances(whitened.where(width == size), "whitened", lambda w, m=np.array(means): w - m)[len(means)]
        model = models[size]
        facts.append((size, model.centre.n, [float(share) for share in model.explained], float(np.abs(own - np.eye(len(means))).max())))
    known = vectors.sparkSession.createDataFrame(facts, "width int, n long, explained array<double>, identity_error double")
    return (rows.join(whitened, "x").withColumn("width", width).join(F.broadcast(known), "width")
            .select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get("explained", "place").alias("explained"), "identity_error"))
