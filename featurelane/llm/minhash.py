"""Near-duplicate documents by a multi-index join over MinHash signatures.

Each distinct set of word shingles gets a signature of ``CHUNKS * CHUNK`` values of
16 bits. Cut into ``CHUNKS`` chunks, two signatures that differ in at most
``2 * CHUNKS - 1`` values differ in at most one value of some chunk. So each
signature is entered once per chunk and left-out value, and all pairs under that
distance meet under a common key. Two sets of similarity 0.8 differ in 12 of 60
values on average; the chance that they never meet is about one in ten million.

Sets that meet are gathered into families, and inside a family every link is
decided on the full sets. A family too large for a task is cut into blocks, and
all pairs of blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelane.llm.graph import connected_components
from featurelane.llm.tables import saved
from featurelane.llm.words import mixed, small_batches, word_hashes

CHUNKS, CHUNK = 12, 5
# Two signatures of sets less alike than about 0.55 differ in more values than this
# but once in ten thousand; sets of similarity 0.8 do once in 10^8.
FAMILY_DISTANCE = 30
BLOCK_SHINGLES = 2_000_000
_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, one after another, and the rows' bounds.

    A shingle is ``size`` words in a row. A text with fewer words has one shingle
    of all its words; one without words has none.
    """
    h, rows = word_hashes(column)
    n = np.diff(rows)
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(h)) - rows[owner]
    code = np.zeros(len(h), dtype=np.uint64)
    for k in range(size):
        later = np.zeros(len(h), dtype=np.uint64)
        later[:max(0, len(h) - k)] = h[k:]
        later[place + k >= n[owner]] = 0
        code = mixed(code + later + np.uint64(k + 1))
    kept = (place == 0) | (place + size <= n[owner])
    code, owner = code[kept], owner[kept]
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    first = np.ones(len(code), dtype=bool)
    first[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    code, owner = code[first], owner[first]
    return code, np.searchsorted(owner, np.arange(len(n) + 1))


def signatures(code: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash values of each nonempty set; zeros for an empty one."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, len(_SEEDS)), dtype=np.uint16)
    if len(full):
        for k, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat(code * seed, bounds[full])
            out[full, k] = mixed(least) >> np.uint64(48)
    return out


def index_keys(signature: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk with each one of its values left out."""
    values = signature.astype(np.uint64).reshape(len(signature), CHUNKS, CHUNK)
    keys = np.empty((len(signature), CHUNKS, CHUNK), dtype=np.uint64)
    for left_out in range(CHUNK):
        packed = np.zeros(values.shape[:2], dtype=np.uint64)
        for k in range(CHUNK):
            if k != left_out:
                packed = packed << np.uint64(16) | values[:, :, k]
        keys[:, :, left_out] = mixed(packed ^ (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK)
                                               + np.uint64(left_out + 1)) * np.uint64(0x9E3779B97F4A7C15))
    return keys.reshape(len(signature), -1)


def _describe(size: int):
    """Rows of (doc_id, number of shingles, set digest, signature) from rows of text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            code, bounds = shingle_sets(batch.column("text"), size)
            n = np.diff(bounds)
            digest = np.zeros((2, len(n)), dtype=np.uint64)
            sums = np.zeros((2, len(code) + 1), dtype=np.uint64)
            np.cumsum(code, out=sums[0, 1:])
            np.cumsum(mixed(code ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
            digest[:] = sums[:, bounds[1:]] - sums[:, bounds[:-1]]
            signature = signatures(code, bounds)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(n.astype(np.int64)),
                "digest_a": pa.array(digest[0].view(np.int64)), "digest_b": pa.array(digest[1].view(np.int64)),
                "signature": pa.array([row.tobytes() for row in signature], pa.binary())})
    return run


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 4096):
            part = batch.slice(first, 4096)
            signature = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(len(part), -1)
            keys = index_keys(signature)
            yield pa.record_batch({"key": pa.array(keys.ravel().view(np.int64)),
                                   "id": pa.array(np.repeat(part.column("id").to_numpy(), keys.shape[1]))})


def _near_in_run(ids: np.ndarray, signature: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all rows of one key whose signatures are within the distance.

    Rows already reached aren't compared with each other, so a run of close copies
    costs one comparison per row.
    """
    links, left = [], np.arange(1, len(ids))
    waiting = [0]
    while len(left):
        if not waiting:
            waiting, left = [left[0]], left[1:]
            continue
        one = waiting.pop()
        near = (signature[left] != signature[one]).sum(axis=1) <= FAMILY_DISTANCE
        links += [(ids[one], x) for x in ids[left[near]]]
        waiting += left[near].tolist()
        left = left[~near]
    return links


def _meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows of equal key, from rows sorted by key.

    A run longer than a batch goes on with the row that began it, which stands for
    the rows before.
    """
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        key = rows.column("key").to_numpy()
        ids = rows.column("id").to_numpy()
        signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(len(rows), -1)
        starts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key)) if len(key) else [0]
        links: set[tuple[int, int]] = set()
        for low, high in zip(starts[:-1], starts[1:]):
            if high - low > 1:
                order = np.argsort(ids[low:high], kind="stable")
                links.update(_near_in_run(ids[low:high][order], signature[low:high][order]))
        a, b = zip(*links) if links else ((), ())
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
        rest = _carried(rows, signature, int(starts[-2])) if len(key) else None


def _carried(rows: pa.Table, signature: np.ndarray, low: int) -> pa.Table:
    """The last run's rows that the next batch may still meet: one per group of close rows."""
    run = signature[low:]
    kept, left = [], np.arange(len(run))
    while len(left):
        kept.append(low + int(left[0]))
        left = left[(run[left] != run[left[0]]).sum(axis=1) > 0]
    return rows.take(kept)


def similar_links(flat: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of rows that connect all sets with 100 * shared >= percent * union.

    ``flat`` holds the sets one after another as small whole numbers. Each set is
    compared with those not reached yet, so that close copies cost one comparison
    each; sets in different groups are all compared.
    """
    size = np.diff(bounds)
    marked = np.zeros(int(flat.max()) + 1 if len(flat) else 1, dtype=np.int32)
    left, links, waiting = np.arange(len(size)), [], []
    inside, starts = flat, bounds[:-1]
    while len(left):
        if not waiting:
            waiting, keep = [left[0]], np.arange(1, len(left))
        else:
            one = waiting.pop()
            own = flat[bounds[one]:bounds[one + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[inside], starts)
            marked[own] = 0
            near = 100 * shared >= percent * (size[left] + size[one] - shared)
            links += [(one, x) for x in left[near].tolist()]
            waiting += left[near].tolist()
            if not near.any():
                continue
            keep = np.flatnonzero(~near)
        left = left[keep]
        if len(left):
            inside = np.concatenate([flat[bounds[x]:bounds[x + 1]] for x in left])
            starts = np.concatenate([[0], np.cumsum(size[left])[:-1]])
    return links


def _links_of_family(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id")
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        ids = rows["id"].to_numpy()
        links = similar_links(flat, bounds, percent)
        return pd.DataFrame({"a": [ids[x] for x, _ in links], "b": [ids[y] for _, y in links]}, dtype="int64")
    return run


def _sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            code, bounds = shingle_sets(batch.column("text"), size)
            yield pa.record_batch({"id": batch.column("id"), "family": batch.column("family"),
                                   "blocks": batch.column("blocks"),
                                   "shingles": pa.array([code[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                                                        pa.binary())})
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by shingle similarity.

    Returns (doc_id, n_shingles, component_id, kept), one row per input row.
    Documents are linked if they share at least ``percent`` hundredths of the union
    of their shingles; component_id is the smallest doc_id reachable by links, and
    only that document is kept. A text without words links with nothing. Rows
    with a null doc_id form no link and are kept; of rows that repeat a doc_id, all
    belong to one group and share its flag. Other columns are ignored.
    """
    described = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                      .mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, digest_a long, "
                                                            "digest_b long, signature binary"))
    usable = described.where("doc_id is not null and n_shingles > 0")
    classes = saved(usable.groupBy("n_shingles", "digest_a", "digest_b")
                    .agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")))
    keyed = classes.select("id", "signature").mapInArrow(_keyed, "key long, id long")
    met = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    shared = keyed.join(met.select("key"), "key", "left_semi")
    runs = (shared.join(classes.select("id", "signature"), "id").select("key", "id", "signature")
            .repartition("key").sortWithinPartitions("key"))
    families = connected_components(runs.mapInArrow(_meet, "a long, b long"))
    links = _confirmed(docs, classes, saved(families), shingle_words, percent)
    groups = connected_components(links)
    ids = saved(classes.join(groups, classes["id"] == groups["node"], "left")
                .select("n_shingles", "digest_a", "digest_b", F.coalesce("component", "id").alias("component_id")))
    same = ["n_shingles", "digest_a", "digest_b"]
    grouped = described.drop("signature").join(ids, same, "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")) \
        .otherwise(F.col("doc_id"))
    return (grouped.select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _confirmed(docs: DataFrame, classes: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between classes of one family, decided on their full sets."""
    sized = families.join(classes.select(F.col("id").alias("node"), "n_shingles"), "node")
    blocks = (sized.groupBy("component").agg(F.sum("n_shingles").alias("total"))
              .select("component", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    members = saved(families.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "blocks"))
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .join(members, "doc_id")
             .select(F.col("doc_id").alias("id"), F.col("component").alias("family"), "blocks", "text"))
    sets = texts.mapInArrow(_sets(size), "id long, family long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                           lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    return (sets.withColumn("pair", F.explode(meetings)).select("family", "pair", "id", "shingles")
            .groupBy("family", "pair").applyInPandas(_links_of_family(percent), "a long, b long"))
