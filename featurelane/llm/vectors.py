"""Near-duplicate vectors: spherical k-means cells, compared block by block.

Each vector belongs to the cell of its nearest centroid. A close partner may lie in
another cell, but then the vector is near the border between the two: seen from the
sphere's centre, its angle to the border is at most the angle to the partner. So a vector
also visits every later cell whose border is that near, and no pair is missed. Inside a
cell, residents and visitors are cut into blocks, and blocks are multiplied with each
other; only counts and joining links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelane.llm.graph import connected_components
from featurelane.llm.tables import saved, spread_hash

CELL = 4000             # vectors per cell aimed at
MOST_CELLS = 4096
SAMPLED_PER_CELL = 20   # vectors per cell that centroids are fitted on
BLOCK = 4000            # vectors in a block
SLACK = 1e-9


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of a spherical k-means over unit vectors."""
    centroids = sample[np.random.default_rng(3).permutation(len(sample))[:cells]].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(sample[k:k + BLOCK] @ centroids.T).argmax(axis=1) for k in range(0, len(sample), BLOCK)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1)
        centroids[size > 0] = sums[size > 0] / size[size > 0, None]
    return np.unique(centroids, axis=0)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of doubles from a column of little-endian binary."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f8").reshape(len(column), -1)


def _unit_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors of any length, scaled to length one."""
    for batch in batches:
        out = []
        for value in batch.column("embedding"):
            v = np.array(value.as_py() or [], dtype=float) if value.is_valid and value.values.null_count == 0 else np.zeros(0)
            good = len(v) and np.isfinite(v).all() and v.any()
            # Dividing by the largest part first keeps the squares in range.
            v = v / np.abs(v).max() if good else v
            out.append((v / np.linalg.norm(v)).astype("<f8").tobytes() if good else None)
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "unit": pa.array(out, pa.binary())})


def _visits(centroids: np.ndarray, cosine: float):
    """The cell of each vector, and the later cells in which a partner may live."""
    reach = np.sqrt(1 - cosine * cosine) + SLACK
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 1e-30))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                near = _matrix(part.column("unit")) @ centroids.T
                home = near.argmax(axis=1)
                inside = near[np.arange(len(part)), home][:, None] - near
                visit = (inside <= reach * apart[home]) & (np.arange(len(centroids)) > home[:, None])
                visit[np.arange(len(part)), home] = True
                row, cell = np.nonzero(visit)
                yield pa.record_batch({"id": part.column("id").take(pa.array(row)), "copies": part.column("copies").take(pa.array(row)),
                                       "cell": pa.array(cell.astype(np.int32)), "resident": pa.array(cell == home[row]),
                                       "unit": part.column("unit").take(pa.array(row))})
    return run


def _near(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` have at least this cosine, exact to double precision.

    Single precision decides all pairs but those at the very border.
    """
    rough = left.astype(np.float32) @ right.astype(np.float32).T
    near = rough >= cosine
    a, b = np.nonzero(np.abs(rough - cosine) < 1e-4)
    for k in range(0, len(a), 50_000):
        x, y = a[k:k + 50_000], b[k:k + 50_000]
        near[x, y] = np.einsum("ij,ij->i", left[x], right[y]) >= cosine
    return near


def _compare(cosine: float):
    """Links of one pair of blocks of a cell: counts by vector, and pairs that join the linked ones.

    Residents are compared with each other and with visitors; two visitors meet elsewhere.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["pair"].iloc[0]["low"], rows["pair"].iloc[0]["high"]
        rows = rows.sort_values("id")
        ids, copies, block = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
        units = np.frombuffer(b"".join(rows["unit"]), dtype="<f8").reshape(len(rows), -1)
        links = np.zeros(len(rows), dtype=np.int64)
        joined = np.arange(len(rows))
        left = np.flatnonzero(block == low)
        right = left if low == high else np.flatnonzero(block == high)
        for start in range(0, len(left), 500):
            one = left[start:start + 500]
            near = _near(units[one], units[right], cosine) & (one[:, None] != right[None, :])
            links[one] += near @ copies[right]
            if low != high:
                links[right] += near.T @ copies[one]
            for k in np.flatnonzero(near.any(axis=1)):
                groups = np.unique(joined[np.append(right[near[k]], one[k])])
                if len(groups) > 1:
                    joined[np.isin(joined, groups)] = groups[0]
        found = links > 0
        return pd.DataFrame({"a": ids[found], "b": ids[joined[found]], "links": links[found]})
    return run


def near_duplicate_groups(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Group the vectors of ``vectors`` (vec_id, embedding) by cosine similarity.

    Returns vec_id, n_links (other vectors with at least this cosine), component_id (the
    smallest vec_id reachable by links) and kept (that smallest one), one row per input
    row. Vectors that are null, empty, zero or hold a null or a non-finite part link with
    nothing, as do vectors of different length with each other; so do rows without vec_id.
    Rows that repeat a vec_id count as vectors of their own. Other columns are ignored.
    """
    rows = saved(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                 .mapInArrow(_unit_vectors, "vec_id long, unit binary"))
    usable = rows.where("vec_id is not null and unit is not null")
    # Equal vectors are one class with a number of its own: several classes may hold the same vec_id.
    classes = saved(usable.groupBy("unit").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
                    .withColumn("id", F.monotonically_increasing_id()))
    found = [_links_of_width(classes.where(F.length("unit") == row["width"]), row["n"], cosine)
             for row in classes.groupBy(F.length("unit").alias("width")).agg(F.count("*").alias("n")).collect()]
    out = usable.select("vec_id").limit(0).selectExpr("vec_id as a", "vec_id as b", "vec_id as links")
    for part in found:
        out = out.union(part)
    linked = saved(out)
    counts = linked.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("a", "b"))
    placed = saved(classes.join(counts, classes["id"] == counts["a"], "left")
                   .join(groups, classes["id"] == groups["node"], "left")
                   .select("unit", "smallest", "component",
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    first = placed.where("component is not null").groupBy("component").agg(F.min("smallest").alias("first"))
    result = saved(placed.join(first, "component", "left")
                   .select("unit", "n_links", F.coalesce("first", "smallest").alias("component_id")))
    usable_row = F.col("vec_id").isNotNull()
    return (rows.join(result, "unit", "left")
            .select("vec_id", F.when(usable_row, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                    F.when(usable_row, F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _links_of_width(classes: DataFrame, n: int, cosine: float) -> DataFrame:
    """Links (a, b, links) among distinct unit vectors of one length."""
    cells = min(MOST_CELLS, max(1, -(-n // CELL)))
    share = min(1.0, SAMPLED_PER_CELL * cells / n)
    sample = classes.where(spread_hash("id") <= share).select("unit").toArrow().column("unit")
    units = _matrix(sample) if len(sample) else _matrix(classes.select("unit").limit(1).toArrow().column("unit"))
    centroids = fit_cells(units, cells)
    placed = saved(classes.select("id", "copies", "unit").mapInArrow(
        _visits(centroids, cosine), "id long, copies long, cell int, resident boolean, unit binary"))
    sizes = placed.groupBy("cell").agg(*[
        F.ceil(F.count_if(who) / BLOCK).cast("int").alias(name)
        for who, name in ((F.col("resident"), "own_blocks"), (~F.col("resident"), "visiting_blocks"))])
    # Residents' blocks come first. They meet every block of the cell; visitors' blocks meet only them.
    dealt = F.xxhash64("id")
    blocked = (placed.join(F.broadcast(sizes.where("own_blocks > 0")), "cell")
               .withColumn("block", F.when(F.col("resident"), F.pmod(dealt, "own_blocks"))
                           .otherwise(F.col("own_blocks") + F.pmod(dealt, F.greatest("visiting_blocks", F.lit(1)))).cast("int"))
               .withColumn("met", F.col("own_blocks") + F.when(F.col("resident"), F.col("visiting_blocks")).otherwise(0)))
    own = F.col("block")
    pairs = F.transform(F.sequence(F.lit(0), F.col("met") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return (blocked.select("cell", F.explode(pairs).alias("pair"), "id", "copies", "block", "unit")
            .groupBy("cell", "pair").applyInPandas(_compare(cosine), "a long, b long, links long"))
