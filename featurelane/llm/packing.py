"""Packing documents into training sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so the plan is made on how
many pieces have each length, whatever the number of documents. Pieces longer than
``capacity / SMALL_SHARE`` are sorted and cut into groups of equal count, and each is
rounded up to its group's longest. For these few sizes a linear programme over
fillings of one sequence, with fillings added as they help, gives the number of
sequences of each filling. Real pieces then take the places of their group, and
the short ones go where they leave the least room.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelane.llm.tables import saved
from featurelane.llm.tokens import Encoder, read_vocabulary
from featurelane.llm.words import small_batches

GROUPS = 100
SMALL_SHARE = 8


def best_filling(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The filling of one sequence worth most: its worth and how often each size occurs."""
    value = np.zeros(capacity + 1)
    layers = []
    for _ in range(capacity // int(sizes.min())):
        best, chosen = value.copy(), np.full(capacity + 1, -1)
        for k, (size, gain) in enumerate(zip(sizes, worth)):
            tried = value[:capacity + 1 - size] + gain
            better = tried > best[size:] + 1e-12
            best[size:][better] = tried[better]
            chosen[size:][better] = k
        layers.append(chosen)
        if (chosen < 0).all():
            break
        value = best
    counts, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for chosen in reversed(layers):
        if chosen[room] >= 0:
            counts[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return float(value[capacity]), counts


def fillings(sizes: np.ndarray, need: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fillings of a sequence and how many sequences get each, so that all sizes are covered."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        inverse = np.linalg.inv(basis)
        worth = inverse.sum(axis=0)
        value, column = best_filling(sizes, worth, capacity)
        if value <= 1 + 1e-7:
            break
        amount, change = inverse @ need, inverse @ column
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    amount = np.floor(np.maximum(np.linalg.inv(basis) @ need, 0) + 1e-7).astype(np.int64)
    plan = [(column.astype(np.int64), int(n)) for column, n in zip(basis.T, amount) if n]
    left = need - sum((column * n for column, n in plan), np.zeros(len(sizes), dtype=np.int64))
    while (left > 0).any():
        column, room = np.zeros(len(sizes), dtype=np.int64), capacity
        for k in np.argsort(-sizes, kind="stable"):
            column[k] = min(max(left[k], 0), room // sizes[k])
            room -= column[k] * sizes[k]
        used = column > 0
        times = int((left[used] // column[used]).min())
        plan.append((column, times))
        left = left - column * times
    return plan


def _runs(lengths: list[list[int]], want: int) -> list[tuple[int, int]]:
    """Take ``want`` pieces from the end of a list of [length, count]; fewer if it runs out."""
    taken = []
    while want and lengths:
        n = min(want, lengths[-1][1])
        taken.append((lengths[-1][0], n))
        want -= n
        lengths[-1][1] -= n
        if not lengths[-1][1]:
            lengths.pop()
    return taken + [(0, want)] * bool(want)


def plan_sequences(counts: np.ndarray, groups: int = GROUPS) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences, as (lengths, number of sequences), for counts by length.

    ``counts[n]`` is the number of pieces of length n; the last index is the capacity.
    """
    capacity = len(counts) - 1
    counts = counts.astype(np.int64).copy()
    small = capacity // SMALL_SHARE
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    large = np.flatnonzero(counts[small + 1:]) + small + 1
    if len(large):
        above = np.cumsum(counts[large][::-1])[::-1]
        group = (above - 1) * groups // above[0]
        starts = np.unique(group, return_index=True)[1]
        members = [large[group == group[k]] for k in starts]
        sizes = np.array([m.max() for m in members])
        need = np.array([counts[m].sum() for m in members])
        stock = [[[int(n), int(counts[n])] for n in m] for m in members]
        for column, times in fillings(sizes, need, capacity):
            places = [_runs(stock[k], times) for k in np.repeat(np.arange(len(sizes)), column)]
            while times:
                n = min(p[0][1] for p in places)
                content = tuple(sorted((p[0][0] for p in places if p[0][0]), reverse=True))
                if content:
                    open_[capacity - sum(content)].append((content, n))
                places = [[(p[0][0], p[0][1] - n)] * (p[0][1] > n) + p[1:] for p in places]
                times -= n
    room = np.zeros(capacity + 1, dtype=np.int64)
    for free, found in open_.items():
        room[free] = sum(n for _, n in found)
    for length in range(small, 0, -1):
        left = int(counts[length])
        while left:
            fit = np.flatnonzero(room[length:])
            if not len(fit):
                fresh = -(-left // (capacity // length))
                open_[capacity].append(((), fresh))
                room[capacity] += fresh
                continue
            free = int(fit[0]) + length
            content, n = open_[free].pop()
            used = min(n, left)
            if n > used:
                open_[free].append((content, n - used))
            open_[free - length].append(((*content, length), used))
            room[free] -= used
            room[free - length] += used
            left -= used
    return [(content, n) for found in open_.values() for content, n in found if content]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each place of the plan: the length, the ranks among pieces of that length, and where it lies."""
    taken: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for content, n in plan:
        offset = 0
        for length in content:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    rows.sort()
    return dict(zip(("length", "rank", "sequence", "offset"), np.array(rows, dtype=np.int64).reshape(-1, 4).T))


def _pieces(vocabulary, capacity: int, with_ids: bool):
    """Pieces of each text, numbered within the task among those of equal length."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        seen = np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = (encoder.ids(text) if text else b"") + b"\0\0\0\0"
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), task, int(seen[length]),
                                 *([own] if with_ids else [])))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"] + ["ids"] * with_ids
            kinds = [batch.schema.field("doc_id").type, pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names=names)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    A document is its token ids and then id 0; a null text has id 0 alone. Only
    documents longer than a sequence are cut; the first piece takes what is left over.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, and the piece's ids as little-endian 32-bit numbers if ``with_ids``. Rows
    that repeat a doc_id, or have none, are packed like others. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = saved(docs.select("doc_id", F.col("text").cast("string"))
                   .mapInArrow(_pieces(shared, capacity, with_ids),
                               f"{columns}, task int, rank long" + ", ids binary" * with_ids))
    tally = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in tally.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = tally.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = places.value
        keys = where["length"] << 44 | where["rank"]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            k = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, side="right") - 1
            sequence = where["sequence"][k] + rank - where["rank"][k]
            yield (batch.drop_columns(["rank"]).append_column("sequence_id", pa.array(sequence))
                   .append_column("offset", pa.array(where["offset"][k])))

    wanted = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return ranked.select(*wanted, "rank").mapInArrow(
        place, columns + ", ids binary" * with_ids + ", sequence_id long, offset long")
