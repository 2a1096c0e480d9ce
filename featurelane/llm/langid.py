"""Language of a text by cross-parsing against suffix automata.

For each language a bounded amount of labelled text is turned into a suffix automaton,
which knows every substring of it. A text is read as a row of phrases, each the longest
match from where the last one ended. In its own language a text needs the fewest
phrases for its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelane.llm.tables import labelled_sample, schema_with
from featurelane.llm.words import small_batches, text_buffers

PARSE_LENGTH = 512      # letters parsed side by side; a phrase ends at such a border
EXCERPT = 4000          # characters of a training text, from a place in it that a hash chooses


def suffix_automaton(codes: Iterable[int], alphabet: int) -> np.ndarray:
    """Transitions of the suffix automaton of a row of codes: state by code, -1 where none leads on."""
    moves: list[list[int]] = [[-1] * alphabet]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append([-1] * alphabet)
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and moves[p][c] < 0:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(moves[q][:])
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p][c] == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return np.array(moves, dtype=np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages in one table of transitions; language k begins at ``roots[k]``."""

    languages: tuple[str, ...]
    letters: np.ndarray         # code of each character; 0 where it isn't a letter
    moves: np.ndarray
    roots: np.ndarray


def _letters_of(column: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letters of each row, with one 0 between words, and the rows' bounds."""
    lower = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    data, bounds = text_buffers(lower)
    characters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    codes = letters[characters]
    after = np.append(False, codes != 0)[:-1] if len(codes) else np.zeros(0, dtype=bool)
    after[begins[:-1][begins[:-1] < len(codes)]] = False        # the letter before a row's first character isn't its own
    kept = (codes != 0) | after
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[begins]


def train_languages(labelled: DataFrame, letters_per_language: int = 40_000) -> LanguageModel:
    """Learn from ``labelled`` (text, label), a bounded sample whose label is a language.

    Each language's automaton holds up to ``letters_per_language`` letters. All sampled texts
    share them evenly, each with an excerpt from anywhere in it; what short texts leave goes
    to longer ones.
    """
    texts: dict[str, list[str]] = {}
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    for row in labelled.select("label", F.substring("text", place, F.lit(EXCERPT)).alias("text")).collect():
        texts.setdefault(row["label"], []).append(row["text"].lower())
    known = sorted({c for found in texts.values() for text in found for c in text if c.isalpha()})
    every = np.array([chr(c).isalpha() for c in range(0x110000)])
    letters = np.where(every, len(known) + 1, 0).astype(np.uint32)     # the last code is that of letters no language uses
    letters[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
    tables, roots = [], []
    for language in sorted(texts):
        parts, left = [], letters_per_language
        for k, text in enumerate(sorted(texts[language], key=lambda t: (len(t), t))):
            parts.append(text[:left // (len(texts[language]) - k)])
            left -= len(parts[-1])
        codes, _ = _letters_of(pa.array(parts), letters)
        table = suffix_automaton(codes.tolist(), len(known) + 2)
        roots.append(sum(len(t) for t in tables))
        tables.append(np.where(table >= 0, table + roots[-1], -1).astype(np.int32))
    width = len(known) + 2
    moves = np.concatenate(tables) if tables else np.zeros((0, width), np.int32)
    return LanguageModel(tuple(sorted(texts)), letters, moves, np.array(roots, dtype=np.int32))


def count_phrases(model: LanguageModel, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases that each row needs in each language. Parts of ``PARSE_LENGTH`` letters are parsed side by side."""
    sizes = np.diff(bounds)
    parts = -(-sizes // PARSE_LENGTH)
    owner = np.repeat(np.arange(len(sizes)), parts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = bounds[:-1][owner] + place * PARSE_LENGTH
    length = np.minimum(PARSE_LENGTH, bounds[1:][owner] - start)
    order = np.argsort(-length, kind="stable")
    start, length, owner = start[order], length[order], owner[order]
    moves, width = model.moves.ravel(), model.moves.shape[1]
    roots = model.roots[:, None]
    state = np.repeat(roots, len(owner), axis=1)
    phrases = np.zeros(state.shape, dtype=np.int32)
    alive = np.searchsorted(-length, -np.arange(PARSE_LENGTH), side="left")
    for k in range(PARSE_LENGTH):
        n = int(alive[k])
        if not n:
            break
        letter = codes[start[:n] + k]
        onward = moves[state[:, :n] * width + letter]
        ends = onward < 0
        # No move leads back to the root, so a parse stands there only where a phrase begins.
        phrases[:, :n] += ends | (state[:, :n] == roots)
        again = moves[roots * width + letter]
        state[:, :n] = np.where(ends, np.where(again < 0, roots, again), onward)
    return np.stack([np.bincount(owner, row, len(sizes)) for row in phrases], axis=1)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` for each whole text.

    The score is the share of the best language in the inverse phrase counts of it and
    the runner-up: from one half, for a tie, towards 1; it is 1 if only one language is
    known. Ties go to the first language in order of name. A null text, or one without a
    letter, is ``und`` with score 0. Columns with the new names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in small_batches(batches):
            codes, bounds = _letters_of(batch.column("text"), model.letters)
            empty = np.diff(bounds) == 0
            if not model.languages:
                best, score = np.zeros(len(batch), dtype=int), np.zeros(len(batch))
            else:
                phrases = np.maximum(count_phrases(model, codes, bounds), 1)
                best = np.where(empty, len(model.languages), phrases.argmin(axis=1))
                two = np.sort(phrases, axis=1)[:, :2]
                score = np.where(empty, 0.0, two[:, 1] / two.sum(axis=1) if two.shape[1] > 1 else 1.0)
            yield (batch.append_column("lang_pred", pa.array(names[best].tolist(), pa.string()))
                   .append_column("lang_score", pa.array(score)))

    return docs.mapInArrow(identify, schema_with(docs, "lang_pred string, lang_score double"))


def language_sample(docs: DataFrame, texts_per_language: int = 200) -> DataFrame:
    """A bounded sample (doc_id, text, label) of the texts of ``docs`` whose ``lang`` is known."""
    return labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), texts_per_language)
