"""Archives, class n-grams, mixing, packing and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import struct
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from featurelane.llm import brown, mixing, packing, queries, warc
from featurelane.llm.tokens import Encoder, read_vocabulary
from featurelane.llm.words import word_hashes

# Invented pages: equal payloads, a null and an empty one, a url that tries to add a header.
PAGES = [(1, "http://a/", "<p>one</p>"), (2, "http://b/", "<p>one</p>"), (5, "http://c/", "<p>one</p>"), (3, None, None), (4, "http://d/\r\nX: y", ""),
         (6, "http://é/", "é" * 40000), (5, "http://c/", "<p>one</p>"), (None, "http://e/", "<p>one</p>"), (7, "http://f/", "\r\n\r\n")]


@pytest.mark.parametrize("least, parts, frames", [(0, 1, 20_000), (11, 3, 20_000), (0, 1, 4), (0, 2, 2)])
def test_archives_give_back_every_page(spark, tmp_path, least, parts, frames):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, payload string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.page_records(pages, least).repartition(parts), path, frames)
    if parts == 1:
        assert len(list((tmp_path / "archives").glob("part-*"))) == math.ceil(len(PAGES) / (frames - 1))
    rows = warc.read_archives(spark, path).collect()
    assert all(r["problem"] is None for r in rows)
    expected = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        same = [p for p, _, h in PAGES if p is not None and (h or "") == (html or "")]
        revisit = page is not None and len(payload) >= least and page < max(same)
        expected.append((f"urn:page:{'none' if page is None else page}", "revisit" if revisit else "response",
                         f"urn:page:{max(same)}" if revisit else "-", base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         len(payload), b"-" if revisit else payload))
    assert sorted(expected) == sorted((r["record_id"], r["record_type"], r["refers_to"] or "-", r["payload_digest"], r["payload_bytes"],
                                       b"-" if r["payload"] is None else bytes(r["payload"])) for r in rows)


def test_damaged_archives_are_reported():
    record = warc.record_bytes({"payload": b"text", "payload_bytes": 4, "record_type": "response", "target_uri": "http://a/",
                                "record_id": "urn:page:1", "refers_to": None, "payload_digest": hashlib.sha1(b"text").hexdigest()})
    assert warc.parse_record(record)["payload"] == b"text"
    for broken in (record[:-1], record.replace(b"WARC/1.1", b"WORC/1.1"), record.replace(b"text\r\n\r\n", b"tixt\r\n\r\n"),
                   record.replace(b"WARC-Date", b"Date"), record + b"x", b""):
        with pytest.raises(ValueError):
            warc.parse_record(broken)
    dictionary = zstandard.ZstdCompressionDict(b"WARC-Type: response\r\n" * 9)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(record)
    packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    for raw in (dictionary.as_bytes(), packed):
        head = struct.pack("<II", warc.DICTIONARY_FRAME, len(raw)) + raw
        assert list(warc.frames_of(head + frame + frame)) == [record, record]
    with pytest.raises(ValueError):
        list(warc.frames_of(head + frame[:-3]))


def test_likelihood_counts_and_base_score(spark):
    rows = [(1, "The cat sat"), (2, "the dog sat"), (3, None), (4, "the bird"), (4, "the bird"), (None, "cat")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string")
    scores, model = brown.text_likelihoods(docs, F.col("doc_id") < 4)
    found = scores.collect()
    seen = Counter("the cat sat the dog sat".split() + ["</s>"] * 3)
    total, distinct = sum(seen.values()), len(seen)
    assert (model.tokens, model.distinct) == (total, distinct)

    def expected(text):
        tokens = (text or "").lower().split() + ["</s>"]
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        return len(tokens), sum(t in seen for t in tokens), round(base, 9)
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 9)) for r in found) == sorted(
        (i or 0, *expected(t)) for i, t in rows)
    assert all(r["score"] < 0 for r in found)
    assert brown.text_likelihoods(docs, F.lit(False))[0].count() == len(rows)
    assert brown.text_likelihoods(docs.limit(0), F.lit(True))[0].count() == 0


def test_classes_beat_single_words_on_held_out_text(spark):
    rng = np.random.default_rng(3)
    subjects, verbs = [f"s{k}" for k in range(40)], [f"v{k}" for k in range(40)]
    rows = [(k, " ".join(w for _ in range(30) for w in (rng.choice(subjects), rng.choice(verbs)))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = brown.text_likelihoods(docs, F.col("doc_id") < 40, classes=4)[0].where("doc_id >= 40").collect()
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 0.2 * sum(r["n_tokens"] for r in held_out)


def test_words_that_are_not_frequent_get_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(brown, "FREQUENT", 20)
    rng = np.random.default_rng(5)
    # Both kinds of words end alike, so that only their neighbours tell them apart.
    kinds = [[f"{kind}{k}xx" for k in range(60)] for kind in "sv"]
    rows = [(k, " ".join(rng.choice(kinds[n % 2]) for n in range(60))) for k in range(60)]
    chosen = brown.choose_classes(spark.createDataFrame(rows, "doc_id long, text string"), classes=3)
    found = {r["word"]: r["class"] for r in chosen.words.collect()}
    frequent = set(chosen.units.frequent.view(np.int64).tolist())
    own = [{found[h] for h in word_hashes(pa.array(kind))[0].view(np.int64).tolist() if h not in frequent} for kind in kinds]
    assert sorted(map(sorted, own)) == [[0], [1]]


def test_no_single_exchange_improves_the_classes():
    pairs = np.random.default_rng(6).integers(0, 50, (30, 30)).astype(float)
    member = brown.exchange_classes(pairs, 5, rounds=50)
    assert member[-1] == 4 and (member[:-1] < 4).all()

    def worth(member):
        one = np.eye(5)[member]
        table = one.T @ pairs @ one
        return sum((n * np.log(np.maximum(n, 1))).sum() * sign
                   for n, sign in ((table, 1), (table.sum(axis=0), -1), (table.sum(axis=1), -1)))
    for unit in range(29):
        for other in range(4):
            changed = member.copy()
            changed[unit] = other
            assert worth(changed) <= worth(member) + 1e-3


def test_mixture_reaches_its_targets(spark):
    rng = np.random.default_rng(8)
    alphabets = {"a": "abcdef", "b": "uvwxyz"}
    rows = [(k, " ".join("".join(rng.choice(list(alphabets[d]), 5)) for _ in range(40)), d, "clash")
            for k in range(300) for d in ["a" if k % 5 else "b"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, mix_rate string")
    rated = mixing.with_rates(docs, docs, None, {"a": 6000.0, "b": 6000.0})
    tokens = {r["label"]: r["t"] for r in rated.selectExpr("label", "mix_rate * mix_words t").groupBy("label").sum("t")
              .withColumnRenamed("sum(t)", "t").collect()}
    assert tokens["a"] == pytest.approx(6000, rel=0.05) and tokens["b"] == pytest.approx(6000, rel=0.05)
    assert {r["label"] for r in mixing.with_rates(docs, docs, None, {"a": 6000.0}).where("mix_copies > 0").collect()} == {"a"}
    smoothed = mixing.with_rates(docs, docs)
    assert smoothed.where("mix_copies < 1").count() == 0
    assert mixing.mixed(smoothed).columns == ["doc_id", "text", "label"]
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "x"), (2, "x")], "doc_id long, text string")
    assert mixing.with_rates(odd, docs).count() == 4
    assert {r["mix_rate"] for r in mixing.with_rates(odd, docs.limit(0)).collect()} == {1.0}
    assert mixing.with_rates(odd.limit(0), docs).count() == 0


def test_rates_say_when_targets_are_out_of_reach(spark, caplog):
    members = spark.createDataFrame([(100, [16, 16])], "mix_words long, mix_posterior array<int>")
    assert mixing.fit_rates(members, 2, targets=[100.0, 100.0]).miss < 1e-3 and not caplog.records
    assert mixing.fit_rates(members, 2, targets=[100.0, 0.0]).miss > 0.9 and "away from its target" in caplog.text


def test_memory_of_memberships_does_not_grow_with_a_text(monkeypatch):
    rng = np.random.default_rng(3)
    model = mixing.DomainModel(tuple("abcd"), rng.normal(size=(mixing.PAIRS, 4)).astype(np.float32))
    data = rng.integers(97, 123, 20_000_000).astype(np.uint8)
    tracemalloc.start()
    long = mixing._posteriors(model, data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200_000_000 and long.sum() == pytest.approx(1)
    bounds = np.array([0, 5, 5, 6, 40_000, 90_001])
    whole = mixing._posteriors(model, data[:90_001], bounds)
    monkeypatch.setattr(mixing, "SLICE", 7)
    assert np.allclose(whole, mixing._posteriors(model, data[:90_001], bounds))


TEXTS = ["", " ", "  ", "a b", " a", "a ", "a  b", "a \n b", "a\n b", "a\n\n b", "a\n ", "\n a", "a\t b", "it's 's ok 'll x", "é ü ²3 ½ x_y __",
         "a  b", "a b", "a. b\n\nc  d,", "日本 語 1२", "<|endoftext|>x", "one, two. three.", "  a  "]


def test_ids_equal_the_tokenizer_s():
    path = queries.tokenizer_file()
    whole = Tokenizer.from_file(path)
    encoder = Encoder(read_vocabulary(path))
    for text in TEXTS * 2:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("capacity", [16, 64])
def test_packing_is_exact_and_tight(spark, capacity):
    rng = np.random.default_rng(1)
    rows = [(k, " ".join(["word"] * int(n))) for k, n in enumerate(rng.integers(0, 90, 400))] + [(7, None), (None, "x"), (7, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int").repartition(4)
    path = queries.tokenizer_file()
    found = packing.pack_documents(docs, path, capacity, with_ids=True).collect()
    encoder = Encoder(read_vocabulary(path))
    taken, texts = {}, {}
    for r in found:
        taken.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        texts.setdefault(r["doc_id"], []).append((r["piece"], r["start"], bytes(r["ids"])))
        assert r["length"] * 4 == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(bytes(r["ids"]))
    for places in taken.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    for doc, text in rows:
        if doc != 7:
            assert b"".join(ids for _, _, ids in sorted(texts[doc])) == encoder.ids(text or "") + b"\0\0\0\0"
    total = sum(r["length"] for r in found)
    assert len(taken) <= math.ceil(total / capacity) * 1.03 + 1
    assert packing.pack_documents(docs.limit(0), path).collect() == []


def test_pipeline_runs_on_test_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
