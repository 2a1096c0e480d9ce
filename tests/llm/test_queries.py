"""Ready-made queries on small tables: columns, folds, and what may influence a prediction.

All texts, urls, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from featurelane.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder_of(spark, tmp_path):
    """Write tables, given as name=(rows, schema), to a new folder and return its path."""
    made = []

    def write(**tables) -> str:
        folder = tmp_path / str(len(made))
        made.append(folder)
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return write


def fold(key: int, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


def documents(texts: dict[int, str | None], langs: dict[int, str | None] | None = None):
    return [(i, t, (langs or {}).get(i), "site", None if t is None else len(t)) for i, t in texts.items()], DOCS


def first_columns(df, expected: str) -> None:
    assert ", ".join(" ".join(c) for c in df.dtypes).startswith(expected)


def test_labels_of_held_out_documents_do_not_influence_toxicity(spark, folder_of):
    rng = np.random.default_rng(1)
    toxic = {i: int(i % 3 == 0) for i in range(90)}
    texts = {i: " ".join([*rng.choice(["tree", "road", "lake", "hill"], 12), *["grumblefish"] * toxic[i]]) for i in toxic}
    texts |= {500: None, 501: ""}

    def scores(labels: dict[int, int]):
        found = queries.document_toxicity(spark, folder_of(
            documents=documents(texts), labels=([(i, 1, t) for i, t in labels.items()], "doc_id long, quality int, toxic int")))
        first_columns(found, "doc_id bigint, held_out boolean, score double, predicted int")
        rows = found.collect()
        assert {r["doc_id"]: r["held_out"] for r in rows} == {i: fold(i, 5) == 0 for i in texts}
        assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)
        return {r["doc_id"]: r["score"] for r in rows}

    plain = scores(toxic)
    assert scores({i: 1 - t if fold(i, 5) == 0 else t for i, t in toxic.items()}) == plain
    assert scores({i: t if fold(i, 5) == 0 else 1 - t for i, t in toxic.items()}) != plain


def test_languages_of_held_out_documents_do_not_influence_predictions(spark, folder_of):
    rng = np.random.default_rng(2)
    letters = {"xa": "abcdefg", "xb": "mnopqrs"}
    langs = {i: ["xa", "xb"][i % 2] for i in range(60)}
    texts = {i: " ".join("".join(rng.choice(list(letters[lang]), 4)) for _ in range(30)) for i, lang in langs.items()}
    texts |= {500: None, 501: "123 !!"}

    def predictions(known):
        found = queries.document_languages(spark, folder_of(documents=documents(texts, known)))
        first_columns(found, "doc_id bigint, held_out boolean, lang_pred string, score double")
        rows = found.collect()
        assert {r["doc_id"]: r["held_out"] for r in rows} == {i: fold(i, 4) == 2 for i in texts}
        return {r["doc_id"]: (r["lang_pred"], r["score"]) for r in rows}

    plain = predictions(langs)
    assert {i: p[0] for i, p in plain.items()} == langs | {500: "und", 501: "und"}
    assert predictions({i: "zz" if fold(i, 4) == 2 else lang for i, lang in langs.items()}) == plain


def test_held_out_texts_do_not_influence_likelihoods(spark, folder_of):
    rng = np.random.default_rng(3)
    texts = {i: " ".join(rng.choice([f"w{k}" for k in range(50)], 40)) for i in range(40)}

    def scores(texts):
        rows = queries.document_likelihoods(spark, folder_of(documents=documents(texts))).collect()
        assert {r["doc_id"]: r["held_out"] for r in rows} == {i: fold(i, 5) == 1 for i in texts}
        learned = [t for i, t in texts.items() if fold(i, 5) != 1]
        assert {r["train_tokens"] for r in rows} == {sum(len(t.split()) + 1 for t in learned)}
        return {r["doc_id"]: r["score"] for r in rows if not r["held_out"]}

    assert scores({i: "other words" if fold(i, 5) == 1 else t for i, t in texts.items()}) == pytest.approx(scores(texts))


def test_quality_verdicts_follow_the_fixed_rule(spark, folder_of):
    texts = {1: " ".join(f"w{k}" for k in range(49)), 2: " ".join(f"w{k}" for k in range(50)), 3: "a b c " * 30, 4: None}
    rows = queries.document_quality(spark, folder_of(
        documents=documents(texts), labels=([(2, 1, 0)], "doc_id long, quality int, toxic int")))
    first_columns(rows, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                        "n_repeat_words bigint, base_failed boolean, kept boolean")
    assert {r["doc_id"]: (r["n_words"], r["base_failed"], r["kept"]) for r in rows.collect()} == {
        1: (49, True, False), 2: (50, False, True), 3: (90, True, False), 4: (0, True, False)}


def test_documents_that_share_four_fifths_of_their_word_pairs_are_linked(spark, folder_of):
    ten = [f"w{k}" for k in range(10)]
    texts = {5: " ".join(ten), 7: " ".join([*ten[:9], "x"]), 8: " ".join([*ten[:8], "y", "z"]), 9: None}
    rows = queries.near_duplicate_documents(spark, folder_of(documents=documents(texts))).collect()
    # 8 of 10 pairs are shared by documents 5 and 7, and 7 of 11 by either and document 8.
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        5: (9, 5, True), 7: (9, 5, False), 8: (9, 8, True), 9: (0, 9, True)}


def test_the_longest_url_rule_wins(spark, folder_of):
    urls = {
        "https://www.Example.com/en/a?b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://shop.example.com/en/#x": ("shop.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/fr/": ("example.com", "/fr/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.b.net/es/1": ("a.b.net", "/es/1", "net/es/", "block"),
        "http://a.net/EN/": ("a.net", "/EN/", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = queries.page_url_verdicts(spark, folder_of(
        pages=([(k, url, "") for k, url in enumerate(urls)], "page_id long, url string, html string"))).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == dict(enumerate(urls.values()))


def test_archived_pages_name_the_last_page_with_their_payload(spark, folder_of):
    pages = {1: None, 2: "", 3: "<p>é</p>", 4: "<p>é</p>", 9: "<p>other</p>"}
    found = queries.page_archives(spark, folder_of(
        pages=([(i, f"http://a/{i}", html) for i, html in pages.items()], "page_id long, url string, html string")))
    first_columns(found, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
    last = {1: 2, 3: 4}
    assert {tuple(r)[:5] for r in found.collect()} == {
        (i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if i in last else "response", last.get(i))
        for i, data in ((i, (html or "").encode()) for i, html in pages.items())}


def test_packed_pieces_cover_every_document(spark, folder_of):
    texts = {1: None, 2: "a few words", 3: "long text " * 3000, 4: "word " * 900}
    found = queries.packed_documents(spark, folder_of(documents=documents(texts)))
    first_columns(found, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
    rows = sorted(found.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = [r for r in rows if r["doc_id"] == doc]
        assert [r["piece"] for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // 2048)
        assert all(r["length"] == 2048 for r in own[1:]) and sum(r["length"] for r in own) == len(ids)
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own)


def test_vectors_are_linked_from_a_cosine_of_nine_tenths(spark, folder_of):
    vectors = [(4, [1.0, 0.0]), (5, [10.0, 4.0]), (6, [10.0, 5.0]), (7, [0.0, 0.0]), (8, None)]
    found = queries.near_duplicate_vectors(spark, folder_of(embeddings=(vectors, "vec_id long, embedding array<float>")))
    # The cosine with vector 4 is 0.93 for vector 5 and 0.89 for vector 6; 5 and 6 have 0.997.
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found.collect()} == {
        4: (1, 4, True), 5: (2, 4, False), 6: (1, 4, False), 7: (0, 7, True), 8: (0, 8, True)}


def test_different_documents_under_one_id_both_stay(spark):
    one, other = "one two three four five six seven", "quite another text about some other things entirely"
    rows = [(1, one), (2, one), (3, one), (3, other), (3, other), (4, other), (5, None), (None, one)]
    docs = spark.createDataFrame([(*r, "site") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, one), (1, one), (3, one), (3, other), (5, "")]
