"""Exact search for the vectors with the largest inner products.

Queries are handed out in blocks of bounded size. Each task goes through its share of the
vectors in tiles: a matrix product scores a tile against a block of queries, and only the
best of each tile go into the query's list. The lists of all tasks are then merged as a
tree, a few at a time, so the work of a merge doesn't depend on how many tasks there were.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelane.llm.matrices import matrices
from featurelane.llm.tables import saved

QUERY_BYTES = 32 << 20      # of query vectors handed out at once, about
TILE = 4096                 # vectors scored at once
TILE_QUERIES = 512          # queries scored at once
MERGED = 16                 # lists that one step of the merge joins
MOST = (1 << 63) - 1


def whole_numbers(matrix: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * part)`` of each part: doubles where they are exact, else Python integers."""
    with np.errstate(over="ignore"):
        scaled = np.floor(scale * matrix)
    if not len(matrix) or not matrix.size or np.abs(scaled).max() < 1 << 53:
        return scaled
    exact = [int(part) * scale if abs(part) > 1 << 53 else int(np.floor(scale * part)) for part in matrix.ravel().tolist()]
    return np.array(exact, dtype=object).reshape(matrix.shape)


def products(queries: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Inner products as long integers; one that doesn't fit counts as the nearest that does."""
    if not tile.shape[1]:
        return np.zeros((len(queries), len(tile)), dtype=np.int64)
    if tile.shape[1] * int(np.abs(queries).max()) * int(np.abs(tile).max()) < 1 << 53:
        return (queries.astype(float) @ tile.astype(float).T).astype(np.int64)
    whole = [np.array([int(part) for part in m.ravel().tolist()], dtype=object).reshape(m.shape) for m in (queries, tile)]
    return np.clip(whole[0] @ whole[1].T, -MOST, MOST).astype(np.int64)


def best_of_tile(scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries are the ``k`` largest of their row; of equal ones those further left."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, dtype=bool)
    least = np.partition(scores, -k, axis=1)[:, -k][:, None]
    above, level = scores > least, scores == least
    for row in np.flatnonzero(above.sum(axis=1) + level.sum(axis=1) > k):
        places = np.flatnonzero(level[row])
        level[row, places[k - above[row].sum():]] = False
    return above | level


class _Best:
    """The best ``k`` so far of each query of one vector length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.score = np.full((len(ids), k), -MOST - 1, dtype=np.int64)      # below all scores: no match yet
        self.match = np.zeros((len(ids), k), dtype=np.int64)

    def meet(self, ids: np.ndarray, tile: np.ndarray) -> None:
        """Score a tile whose ids ascend."""
        low, high = np.searchsorted(ids, self.ids), np.searchsorted(ids, self.ids, side="right")
        for first in range(0, len(self.ids), TILE_QUERIES):
            part = slice(first, first + TILE_QUERIES)
            scores = products(self.queries[part], tile)
            for row in np.flatnonzero(high[part] > low[part]):
                scores[row, low[part][row]:high[part][row]] = -MOST - 1
            row, column = np.nonzero(best_of_tile(scores, self.k))
            place = np.arange(len(row)) - np.searchsorted(row, row)
            more = min(self.k, tile.shape[0])
            score, match = (np.empty((len(scores), more), dtype=np.int64) for _ in range(2))
            score[row, place], match[row, place] = scores[row, column], ids[column]
            score, match = np.hstack([self.score[part], score]), np.hstack([self.match[part], match])
            order = np.lexsort((match, ~score), axis=1)[:, :self.k]
            self.score[part], self.match[part] = np.take_along_axis(score, order, 1), np.take_along_axis(match, order, 1)


def _search(shared, k: int, scale: int):
    """The list of each query over the vectors of one task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = {width: (numbers, _Best(ids, queries, k)) for width, (numbers, ids, queries) in shared.value.items()}
        for batch in batches:
            known = batch.column("vec_id").to_numpy()
            for rows, matrix in matrices(batch.column("embedding")):
                if matrix.shape[1] not in asked:
                    continue
                for first in range(0, len(rows), TILE):
                    ids = known[rows[first:first + TILE]]
                    order = np.argsort(ids, kind="stable")
                    asked[matrix.shape[1]][1].meet(ids[order], whole_numbers(matrix[first:first + TILE][order], scale))
        for numbers, best in asked.values():
            found = best.score > -MOST - 1
            entries = pa.StructArray.from_arrays([pa.array(~best.score[found]), pa.array(best.match[found])], ["rest", "vec_id"])
            bounds = np.concatenate([[0], np.cumsum(found.sum(axis=1))]).astype(np.int32)
            yield pa.record_batch({"query": pa.array(numbers), "query_id": pa.array(best.ids),
                                   "best": pa.ListArray.from_arrays(pa.array(bounds), entries)})
    return run


def _merged(lists: DataFrame, k: int) -> DataFrame:
    """One list per query from those of all tasks."""
    shards = (lists.agg(F.max("shard")).first()[0] or 0) + 1
    while True:
        shards = -(-shards // MERGED)
        lists = (lists.groupBy("query", "query_id", F.floor(F.col("shard") / MERGED).alias("shard"))
                 .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")))
        if shards == 1:
            return lists


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query.

    Both tables have vec_id and embedding; other columns are ignored. Parts are taken as
    ``floor(scale * part)``, so scores are exact integers. Returns query_id, rank (from 1),
    vec_id and score, ties in order of vec_id. Vectors that are null or hold a null or a
    non-finite part take no part, nor do rows without vec_id. A query never meets rows of its
    own vec_id, nor vectors of another length; rows that repeat a vec_id count each. A query
    that meets nothing has no row.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
            "vec_id is not null and embedding is not null")

    asked = saved(usable(queries).withColumn("query", F.monotonically_increasing_id()))
    size = asked.agg(F.sum(8 * F.size("embedding"))).first()[0] or 0
    blocks, spark, found = 1 + size // QUERY_BYTES, vectors.sparkSession, []
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        numbers, ids = own.column("query").to_numpy(), own.column("vec_id").to_numpy()
        shared = spark.sparkContext.broadcast({matrix.shape[1]: (numbers[rows], ids[rows], whole_numbers(matrix, scale))
                                               for rows, matrix in matrices(own.column("embedding").combine_chunks())})
        lists = saved(usable(vectors).mapInArrow(_search(shared, k, scale), "query long, query_id long, "
                                                 "best array<struct<rest: long, vec_id: long>>")
                      .where(F.size("best") > 0).withColumn("shard", F.spark_partition_id()))
        found.append(saved(_merged(lists, k)) if blocks > 1 else _merged(lists, k))
        shared.unpersist()
    return (reduce(DataFrame.union, found).select("query_id", F.posexplode("best").alias("place", "match"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-1 - F.col("match.rest")).alias("score")))
