"""Text likelihood under a class-based bigram model.

Words belong to units: each frequent word is one, and the rest share a unit by how
they end, so that every word, known or not, has a unit. Exchange clustering moves units
between classes while the classes predict each other better. A word's probability is
that of its class after the class before, times that of the word within its class:

    P(word | before) = P(class | class before) * P(word | class)

Every other word that occurs often enough then leaves its unit for the class that its
neighbours speak for. Counts come from all training texts. Those of words that aren't
frequent stay in a distributed table with their classes. Texts are dealt to blocks once, and
each block meets the rows of its own words; of each text a row of small counts remains, from
which the class table is added up and every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelane.llm.tables import saved
from featurelane.llm.words import small_batches, text_buffers, word_hashes, word_spans
from featurelane.session import new_work_dir

FREQUENT = 1000         # most words that are a unit of their own
ENDINGS = 256           # units for the rest, by their last two bytes
CLASSES = 48            # for corpora of millions of words; short texts call for fewer
LEAST = 2               # occurrences from which a word gets a class of its own
BLOCK_BYTES = 16 << 20  # text in a block, about
DISCOUNT = 0.6          # tokens per distinct rare word that are set aside for words never seen
MOST_WORDS = 400_000    # words counted in a task before they are passed on
MOST_USES = 4_000_000   # uses of words gathered in a task before they are passed on


@dataclass(frozen=True)
class Units:
    """The frequent words, by hash in rising order."""

    frequent: np.ndarray

    @property
    def count(self) -> int:
        return len(self.frequent) + ENDINGS + 1

    def common(self, unit: np.ndarray) -> np.ndarray:
        """Whether each unit is a frequent word or the end mark."""
        return (unit < len(self.frequent)) | (unit == self.count - 1)

    def split(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit and hash of each word, each row closed by the end mark's unit, and the rows' bounds."""
        h, rows = word_hashes(column)
        data, bounds = text_buffers(column)
        _, ends, _ = word_spans(data, bounds)
        unit = np.full(len(h), 0, dtype=np.int64)
        if len(h):
            last = data[ends - 1].astype(np.int64)
            before = data[np.maximum(ends - 2, 0)].astype(np.int64)
            unit = len(self.frequent) + (last * 31 + before * 7) % ENDINGS
        if len(self.frequent) and len(h):
            place = np.minimum(np.searchsorted(self.frequent, h), len(self.frequent) - 1)
            unit = np.where(self.frequent[place] == h, place, unit)
        n = np.diff(rows)
        closed = np.full(len(h) + len(n), self.count - 1, dtype=np.int64)
        hashes = np.zeros(len(closed), dtype=np.uint64)
        inside = np.ones(len(closed), dtype=bool)
        inside[rows[1:] + np.arange(len(n))] = False
        closed[inside], hashes[inside] = unit, h
        return closed, hashes, rows + np.arange(len(rows))


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often they occur, summed over many texts before they leave the task."""
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def passed_on() -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(words.view(np.int64)), "n": pa.array(counts)})

    for batch in small_batches(batches):
        found, n = np.unique(word_hashes(batch.column("text"))[0], return_counts=True)
        words, where = np.unique(np.concatenate([words, found]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, n]), len(words)).astype(np.int64)
        if len(words) > MOST_WORDS:
            yield passed_on()
            words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    yield passed_on()


def _neighbours(units: Units):
    """Counts of neighbouring units in a task; the start of a text follows an end mark."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(units.count * units.count, dtype=np.int32)
        for batch in small_batches(batches):
            unit, _, _ = units.split(batch.column("text"))
            if len(unit):
                before = np.concatenate([[units.count - 1], unit[:-1]])
                found, n = np.unique(before * units.count + unit, return_counts=True)
                table[found] += n.astype(np.int32)
        found = np.flatnonzero(table)
        yield pa.record_batch({"pair": pa.array(found), "n": pa.array(table[found].astype(np.int64))})
    return run


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 6) -> np.ndarray:
    """Class of each unit, from counts of neighbours (unit before by unit after).

    Units start in classes by frequency, in turn. Each unit in order of frequency goes
    to the class where sum(n log n) over class pairs less that over classes is largest,
    until none moves. The last unit keeps the last class for itself.
    """
    total = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = [u for u in np.argsort(-total, kind="stable") if u != len(pairs) - 1 and total[u]]
    member = np.zeros(len(pairs), dtype=np.int64)
    member[order] = np.arange(len(order)) % (classes - 1)
    member[-1] = classes - 1

    def worth(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    one = np.eye(classes)
    after = pairs @ one[member]                     # unit by class after it
    before = pairs.T @ one[member]                  # unit by class before it
    table = one[member].T @ after
    for _ in range(rounds):
        moved = 0
        for u in order:
            old, own = member[u], pairs[u, u]
            row, column = after[u].copy(), before[u].copy()
            row[old] -= own
            column[old] -= own
            table[old] -= row
            table[:, old] -= column
            table[old, old] -= own
            left, right = table.sum(axis=1) + column, table.sum(axis=0) + row
            gain = (worth(table + row) - worth(table)).sum(axis=1) + (worth(table.T + column) - worth(table.T)).sum(axis=1)
            corner = np.diag(table)
            gain += (worth(corner + row + column + own) - worth(corner + row) - worth(corner + column) + worth(corner))
            gain -= worth(left + row.sum() + own) - worth(left) + worth(right + column.sum() + own) - worth(right)
            new = int(gain[:-1].argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += row
            table[:, new] += column
            table[new, new] += own
            if new != old:
                moved += 1
                member[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return member


def _contexts(units: Units, member: np.ndarray, classes: int):
    """How often each word that isn't frequent follows and precedes each class.

    A cell is the class before the word, or ``classes`` more than the class after it. A word's
    uses are added up over millions before they leave the task.
    """
    def passed_on(uses: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, before, after = (np.concatenate(part) for part in zip(*uses))
        words, local = np.unique(word, return_inverse=True)
        cells = np.concatenate([local * 2 * classes + before, local * 2 * classes + classes + after])
        cells, n = np.unique(cells, return_counts=True)
        bounds = pa.array(np.searchsorted(cells, np.arange(len(words) + 1) * 2 * classes).astype(np.int32))
        return pa.record_batch({"word": pa.array(words.view(np.int64)),
                                "cell": pa.ListArray.from_arrays(bounds, pa.array((cells % (2 * classes)).astype(np.int8))),
                                "n": pa.ListArray.from_arrays(bounds, pa.array(n.astype(np.int32)))})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, gathered = [], 0
        for batch in small_batches(batches):
            unit, h, _ = units.split(batch.column("text"))
            group = member[unit].astype(np.int16)
            at = np.flatnonzero(~units.common(unit))
            if len(at):
                uses.append((h[at], np.where(at > 0, group[at - 1], classes - 1), group[at + 1]))
                gathered += len(at)
            if gathered > MOST_USES:
                yield passed_on(uses)
                uses, gathered = [], 0
        if uses:
            yield passed_on(uses)
    return run


def _best_classes(table: np.ndarray):
    """The class under which a word and its neighbours are likeliest, for words used often enough."""
    after = np.log(table) - np.log(table.sum(axis=1, keepdims=True))
    before = after.T - np.log(table.sum(axis=0))        # less the word's share of its class, which falls with the class's size
    worth = np.concatenate([after, before])[:, :-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                parts = part.column("uses").flatten()
                sizes = np.diff(part.column("uses").offsets.to_numpy())
                word = np.repeat(np.repeat(np.arange(len(part)), sizes), np.diff(parts.field("cell").offsets.to_numpy()))
                cell, n = parts.field("cell").flatten().to_numpy(), parts.field("n").flatten().to_numpy()
                counts = np.bincount(word * len(worth) + cell, n, len(part) * len(worth)).reshape(len(part), -1)
                often = counts.sum(axis=1) >= 2 * LEAST
                yield pa.record_batch({"word": part.column("word").filter(pa.array(often)),
                                       "class": pa.array((counts[often] @ worth).argmax(axis=1).astype(np.int32))})
    return run


@dataclass(frozen=True)
class Classes:
    """The units, their classes and how often each is followed by each, and all words (word, n, class).

    ``class`` is -1 for a word that has that of its unit. The end mark isn't a row of the words.
    """

    units: Units
    member: np.ndarray
    pairs: np.ndarray
    count: int
    words: DataFrame


def choose_classes(texts: DataFrame, classes: int = CLASSES) -> Classes:
    """Choose the class of every word from all of ``texts`` (text); ``classes`` is 63 at most."""
    texts = texts.select(F.col("text").cast("string").alias("text"))
    counts = saved(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    units = Units(np.sort(np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)))
    pairs = np.zeros(units.count * units.count)
    found = texts.mapInArrow(_neighbours(units), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    pairs = pairs.reshape(units.count, units.count)
    member = exchange_classes(pairs, classes)
    one = np.eye(classes)[member]
    chosen = (texts.mapInArrow(_contexts(units, member, classes), "word long, cell array<tinyint>, n array<int>")
              .groupBy("word").agg(F.collect_list(F.struct("cell", "n")).alias("uses"))
              .mapInArrow(_best_classes(one.T @ pairs @ one + 0.1), "word long, class int"))
    words = saved(counts.join(chosen, "word", "left").select("word", "n", F.coalesce("class", F.lit(-1)).alias("class")))
    return Classes(units, member, pairs, classes, words)


def _block_words(units: Units):
    """The distinct words of a block that aren't frequent."""
    def run(texts: pa.Table) -> pa.Table:
        words = np.zeros(0, np.uint64)
        for batch in small_batches(texts.to_batches()):
            unit, h, _ = units.split(batch.column("text"))
            words = np.union1d(words, h[~units.common(unit)])
        return pa.table({"block": pa.array(np.full(len(words), texts.column("block")[0].as_py())), "word": pa.array(words.view(np.int64))})
    return run


class _Known:
    """Counts and classes of the words of a block."""

    def __init__(self, rows: pa.Table):
        word = rows.column("word").to_numpy().view(np.uint64)
        self.word, first = np.unique(word, return_index=True)
        self.n = rows.column("n").to_numpy()[first]
        self.group = rows.column("class").to_numpy()[first]

    def find(self, units: Units, member: np.ndarray, unit: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each word, whether it is the word's own, and the word's count unless it is frequent."""
        if not len(self.word):
            return member[unit], np.zeros(len(unit), dtype=bool), np.zeros(len(unit), dtype=np.int64)
        place = np.minimum(np.searchsorted(self.word, h), len(self.word) - 1)
        found = (self.word[place] == h) & ~units.common(unit)
        own = found & (self.group[place] >= 0)
        return np.where(own, self.group[place], member[unit]), own, np.where(found, self.n[place], 0)


def _summaries(units: Units, member: np.ndarray, classes: int):
    """One row per text of a block: what its words add to the counts and to its scores.

    ``cell`` numbers pairs of neighbouring classes, then units of known words without a class
    of their own, then units of words never seen, then own classes; ``times`` says how often
    each occurs. ``logs`` holds the sums of log10(n + 0.5) and of log10(n) over the words that
    aren't frequent.
    """
    starts = np.cumsum([0, classes * classes, units.count, units.count, classes])

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        known, done = _Known(words), []
        for batch in small_batches(texts.to_batches()):
            unit, h, bounds = units.split(batch.column("text"))
            group, own, n = known.find(units, member, unit, h)
            seen = units.common(unit) | (n > 0)
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
            pair = np.append(classes - 1, group[:-1]) * classes + group
            word = np.where(own, starts[3] + group, np.where(seen, starts[1], starts[2]) + unit)
            cell, times = np.unique(np.concatenate([owner * starts[4] + pair, owner * starts[4] + word]), return_counts=True)
            rows = pa.array(np.searchsorted(cell, np.arange(len(batch) + 1) * starts[4]).astype(np.int32))
            rare = ~units.common(unit)
            done.append(pa.record_batch({
                "doc_id": batch.column("doc_id"), "learned": batch.column("learned"), "n_tokens": pa.array(np.diff(bounds)),
                "n_known": pa.array(np.bincount(owner, seen, len(batch)).astype(np.int64)),
                "log_half": pa.array(np.bincount(owner, rare * np.log10(n + 0.5), len(batch))),
                "log_n": pa.array(np.bincount(owner, rare * np.log10(np.maximum(n, 1)), len(batch))),
                "cell": pa.ListArray.from_arrays(rows, pa.array((cell % starts[4]).astype(np.int32))),
                "times": pa.ListArray.from_arrays(rows, pa.array(times.astype(np.int32)))}))
        return pa.Table.from_batches(done, SUMMARIES)
    return run


SUMMARIES = pa.schema({"doc_id": pa.int64(), "learned": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "log_half": pa.float64(),
                       "log_n": pa.float64(), "cell": pa.list_(pa.int32()), "times": pa.list_(pa.int32())})


def summarise(docs: DataFrame, chosen: Classes) -> DataFrame:
    """The summary of each text of ``docs`` (doc_id, text, learned), stored in the shared folder."""
    spark, units = docs.sparkSession, chosen.units
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BLOCK_BYTES)))
    own = dealt.groupBy("block").applyInArrow(_block_words(units), "block long, word long").join(chosen.words, "word")
    path = f"{new_work_dir(spark, 'likelihoods')}/summaries"
    (dealt.groupBy("block").cogroup(own.groupBy("block"))
     .applyInArrow(_summaries(units, chosen.member, chosen.count),
                   "doc_id long, learned boolean, n_tokens long, n_known long, log_half double, log_n double, cell array<int>, times array<int>")
     .write.parquet(path))
    return spark.read.parquet(path)


def _added_up(cells: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells)
        for batch in batches:
            total += np.bincount(batch.column("cell").flatten().to_numpy(), batch.column("times").flatten().to_numpy(), cells)
        found = np.flatnonzero(total)
        yield pa.record_batch({"cell": pa.array(found), "times": pa.array(total[found].astype(np.int64))})
    return run


@dataclass(frozen=True)
class ClassModel:
    """Log10 probabilities by cell of the summaries, and the training counts of single words.

    A known word that isn't frequent lacks log10 of its count in its cell.
    """

    scores: np.ndarray
    base: np.ndarray
    tokens: int
    distinct: int


def fit_model(summaries: DataFrame, chosen: Classes) -> ClassModel:
    """Add up the summaries of learned texts. Without any, all words are unknown."""
    units, classes, member = chosen.units, chosen.count, chosen.member
    cells = classes * classes + 2 * units.count + classes
    added = np.zeros(cells)
    found = (summaries.where("learned").select("cell", "times").mapInArrow(_added_up(cells), "cell long, times long")
             .groupBy("cell").agg(F.sum("times").alias("times")).toArrow())
    added[found.column("cell").to_numpy()] = found.column("times").to_numpy()
    table, left = added[:classes * classes].reshape(classes, classes), added[classes * classes:][:units.count]
    seen, one = chosen.pairs.sum(axis=0), np.eye(classes)[member]
    rare = ~units.common(np.arange(units.count))
    counted = chosen.words.agg(F.count("*"), F.count_if(F.col("class") < 0)).first()
    given = min(0.9, DISCOUNT * max(1, counted[1] - len(units.frequent)) / max(1.0, left[rare].sum()))
    weight = np.maximum(left, 0.5)
    whole = table.sum(axis=0) + one.T @ (weight - left)
    table = table + 0.1
    scores = np.concatenate([np.log10(table / table.sum(axis=1, keepdims=True)).ravel(), np.log10(np.where(rare, 1 - given, weight) / whole[member]),
                             np.log10(given * weight / whole[member]), -np.log10(np.maximum(whole, 0.5))])
    base = np.zeros(cells)
    base[classes * classes:][:units.count] = np.where(rare, 0, np.log10(seen + 0.5))
    return ClassModel(scores, base, int(seen.sum()), counted[0] + int(seen[-1] > 0))


def _scores(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ClassModel = shared.value
        for batch in batches:
            cell, times = batch.column("cell").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            owner = np.repeat(np.arange(len(batch)), np.diff(batch.column("cell").offsets.to_numpy()))
            tokens = batch.column("n_tokens").to_numpy()
            base = np.bincount(owner, model.base[cell] * times, len(batch)) + batch.column("log_half").to_numpy()
            score = np.bincount(owner, model.scores[cell] * times, len(batch)) + batch.column("log_n").to_numpy()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "learned": batch.column("learned"), "n_tokens": pa.array(tokens),
                                   "n_known": batch.column("n_known"), "score": pa.array(score),
                                   "base_score": pa.array(base - tokens * np.log10(model.tokens + 0.5 * (model.distinct + 1)))})
    return run


def text_likelihoods(docs: DataFrame, learned: Column, classes: int = CLASSES) -> tuple[DataFrame, ClassModel]:
    """Score each whole text of ``docs`` (doc_id, text) under a model of the texts that ``learned`` marks.

    Returns doc_id, learned, n_tokens (words and an end mark), n_known (those seen in training),
    ``score``, the log10 probability of the text, and ``base_score``, the same under single
    words with half a count added; and the model. One row per input row; a null text is an end
    mark alone. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(learned, F.lit(False)).alias("learned"))
    chosen = choose_classes(texts.where("learned"), classes)
    summaries = summarise(texts, chosen)
    model = fit_model(summaries, chosen)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return summaries.mapInArrow(_scores(shared), "doc_id long, learned boolean, n_tokens long, n_known long, "
                                                 "score double, base_score double"), model
