"""Quality filter: text statistics and a learned list of rejection rules.

All statistics are Spark expressions on the whole text. Rules are learned by
sequential covering: thresholds are joined to a rule while they rule out good
examples, the rule is cut back on examples held back from its growth, and the
examples it covers are set aside before the next one. The result is an ordered
list of threshold conditions that reads like a hand-written filter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelane.llm.tables import saved, spread_hash, weight_of

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What rules may test, in thousandths where it is a share.
FEATURES = {
    "symbol_share": lambda: _share("n_symbols", "word_chars"),
    "distinct_word_share": lambda: _share("n_distinct_words", "n_words"),
    "repeat_share": lambda: _share("n_repeat_words", "n_words"),
    "dup_line_share": lambda: _share("n_dup_lines", "n_lines"),
    "mean_word_length": lambda: _share("word_chars", "n_words"),
    "n_words": lambda: F.col("n_words"),
}


def _share(part: str, whole: str) -> Column:
    return F.floor(1000 * F.col(part) / F.greatest(F.col(whole), F.lit(1))).cast("long")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _covered_words(codes: Column) -> Column:
    """Words inside 3-word windows whose code occurs more than once."""
    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: F.get(ordered, i - 1)["code"].eqNullSafe(x["code"])
                         | F.get(ordered, i + 1)["code"].eqNullSafe(x["code"]))
        places = F.array_sort(F.transform(again, lambda x: x["place"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda done, x: F.struct(
            (done["words"] + x + 3 - F.greatest(x, done["end"])).alias("words"), (x + 3).alias("end")))["words"]

    ordered = F.array_sort(F.transform(codes, lambda x, i: F.struct(x.alias("code"), i.alias("place"))))
    return F.when(F.size(F.array_distinct(codes)) == F.size(codes), F.lit(0)).otherwise(_bound(ordered, covered))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts over each whole text: ``COUNTS``, n_distinct_words and n_lines.

    Words are runs of characters other than ASCII white space. A null text has no
    words and no lines. Columns that already have these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))

    def counted(words: Column) -> Column:
        codes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                        1, F.greatest(F.size(words) - 2, F.lit(0)))
        return F.struct(F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct_words"),
                        F.length(F.array_join(words, "")).alias("word_chars"),
                        _bound(codes, _covered_words).alias("n_repeat_words"))

    def repeated(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    both = F.struct(_bound(words, counted).alias("w"), _bound(lines, repeated).alias("l"),
                    F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"))
    stats = _bound(both, lambda x: F.struct(*[
        x[part][name].cast("long").alias(name) for part, name in (
            ("w", "n_words"), ("w", "word_chars"), ("w", "n_distinct_words"), ("w", "n_repeat_words"),
            ("l", "n_lines"), ("l", "n_dup_lines"))], x["n_symbols"].cast("long").alias("n_symbols")))
    # A generator keeps the optimizer from working the counts out anew for each use.
    return docs.drop(*COUNTS, "n_distinct_words", "n_lines").select("*", F.inline(F.array(stats)))


def base_failed() -> Column:
    """Whether a text is too short or mostly repeats itself, from its counts."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: int

    def column(self) -> Column:
        value = FEATURES[self.feature]()
        return value > self.threshold if self.above else value <= self.threshold


def rejected_by(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that a row meets, from 1; null if none."""
    found = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        found = F.when(met, F.lit(k)).otherwise(found)
    return found


def learn_rules(labelled: DataFrame, precision: float = 0.95, cuts: int = 24) -> list[list[Condition]]:
    """Learn when to reject from a bounded sample (doc_id, text, label); label 0 is rejected.

    Each feature is cut at up to ``cuts`` quantiles, and examples are counted by their
    bins. A rule is kept if at least ``precision`` of the held-back examples that it
    covers are to be rejected. Without examples of both labels there is no rule.
    A column ``weight`` says how many documents an example stands for, so that precision
    is that among all labelled documents where one label was sampled more thinly.
    """
    stats = with_text_statistics(labelled.where("label in (0, 1)")).drop("text")
    values = stats.select("label", weight_of(stats).alias("weight"), (spread_hash("doc_id", F.lit("held")) < 1 / 3).alias("held"), (~base_failed()).alias("passed"),
                          *[f().alias(name) for name, f in FEATURES.items()]).where("passed")
    values = saved(values)
    shares = [k / (cuts + 1) for k in range(1, cuts + 1)]
    steps = values.groupBy("label").agg(*[F.percentile_approx(name, shares, 1000).alias(name) for name in FEATURES])
    found = steps.collect()
    if len(found) < 2:
        return []
    edges = {name: sorted({v for row in found for v in row[name]}) for name in FEATURES}
    keys = ["label", "weight", "held"]
    cells = values.select(*keys, *[_bin(name, edges[name]).alias(name) for name in FEATURES]).groupBy(*keys, *FEATURES).count().collect()
    table = np.array([[r[name] for name in FEATURES] for r in cells])
    bad = np.array([r["label"] == 0 for r in cells])
    held = np.array([r["held"] for r in cells])
    return _cover(table, bad, held, np.array([r["count"] * r["weight"] for r in cells]), edges, precision)


def _bin(name: str, edges: list[int]) -> Column:
    """How many of ``edges`` lie below the feature."""
    value = F.col(name)
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < value))


def _threshold(edges: list[int], above: bool, k: int) -> int:
    """The threshold of a condition; one on large values lies halfway to the next edge, to spare good texts."""
    return int((edges[k] + edges[k + 1]) // 2 if above and k + 1 < len(edges) else edges[k])


def _cover(table, bad, held, count, edges, precision) -> list[list[Condition]]:
    names = list(edges)
    tests = [(f, above, k) for f, name in enumerate(names) for k in range(len(edges[name])) for above in (True, False)]
    meets = {t: (table[:, t[0]] > t[2]) if t[1] else (table[:, t[0]] <= t[2]) for t in tests}

    def tally(rows) -> tuple[float, float]:
        return float(count[rows & bad].sum()), float(count[rows & ~bad].sum())

    open_, rules = np.ones(len(table), dtype=bool), []
    while (open_ & bad & ~held).any():
        rule, rows = [], open_ & ~held
        p, n = tally(rows)
        while n:
            gains = {}
            for t in tests:
                p2, n2 = tally(rows & meets[t])
                gains[t] = p2 * (np.log2(p2 / (p2 + n2)) - np.log2(p / (p + n))) if p2 else 0.0
            best = max(gains, key=gains.get)
            if gains[best] <= 1e-9:
                break
            rule.append(best)
            rows = rows & meets[best]
            p, n = tally(rows)

        def worth(size: int) -> tuple[float, int]:
            p, n = tally(open_ & held & np.logical_and.reduce([meets[t] for t in rule[:size]]))
            return ((p - n) / (p + n) if p + n else -1.0), -size
        if not rule:
            break
        rule = rule[:-max(worth(k) for k in range(1, len(rule) + 1))[1]]
        covered = np.logical_and.reduce([meets[t] for t in rule])
        p, n = tally(open_ & held & covered)
        if not p or p < precision * (p + n):
            break
        rules.append([Condition(names[f], above, _threshold(edges[names[f]], above, k)) for f, above, k in rule])
        open_ = open_ & ~covered
    return rules


def judge_quality(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``docs`` with their counts, ``base_failed``, the number of the rejecting ``rule`` and ``kept``.

    Columns of ``docs`` that have the name of a new column are replaced.
    """
    new = [*COUNTS, "n_distinct_words", "n_lines", "base_failed", "rule", "kept"]
    counted = with_text_statistics(docs.drop(*new))
    return (counted.withColumn("base_failed", base_failed()).withColumn("rule", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
