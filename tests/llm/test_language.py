"""Language identification on held-out rows and odd texts."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from wardline.llm import language


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 7, 12, 40):
        codes = language.codewords(n)
        assert len(codes) == n
        gaps = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(gaps) >= max(1, codes.shape[1] // 4)


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    got = language.identify_languages_job(spark, sf_dir).join(docs, "doc_id").where("held_out").collect()
    right = np.mean([r.lang == r.lang_pred for r in got])
    assert len(got) > 200 and right > 0.98
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts_and_tables(spark):
    rows = [(i, "der hund und die katze" if i % 2 else "the dog and the cat", "de" if i % 2 else "en")
            for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "123 !?"), (4, "dog"), (5, "ß"), (6, "katze und hund " * 5000)],
        "doc_id long, text string").selectExpr("*", "'x' as score")
    got = {r.doc_id: r for r in language.predict(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert got[4].lang_pred == "en" and got[6].lang_pred == "de" and got[5].lang_pred in ("de", "en")
    none = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.predict(odd, none).collect()} == {"und"}
    assert language.predict(odd.where("false"), model).count() == 0
    single = language.train(docs.where("lang = 'de'"))
    assert language.predict(odd.where("doc_id = 4"), single).first().lang_pred == "de"


def _counts(texts, langs):
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(langs, pa.string())], ["text", "lang"])
    return {(r["lang"], r["bucket"]): r["n"] for b in language._count(iter([batch])) for r in b.to_pylist()}


def test_ngrams_do_not_depend_on_the_parts(monkeypatch):
    texts = ["Der Hund", "", None, "a", "the cat and the dog", "ß", "ÉTÉ à la mer", "no"]
    langs = ["de", "de", "en", "en", "en", "de", "fr", "en"]
    whole = _counts(texts, langs)
    one_by_one = {}
    for text, lang in zip(texts, langs):
        for key, n in _counts([text], [lang]).items():
            one_by_one[key] = one_by_one.get(key, 0) + n
    assert whole == one_by_one and len(whole) > 50
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(language, "PART_BYTES", size)
        assert _counts(texts, langs) == whole


def test_a_long_text_takes_little_memory():
    text = "the dog and the cat " * 200_000
    tracemalloc.start()
    try:
        assert _counts([text], ["en"])
        assert tracemalloc.get_traced_memory()[1] < 10 * len(text)
    finally:
        tracemalloc.stop()
