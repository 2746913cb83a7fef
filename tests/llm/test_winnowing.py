"""Winnowing against a plain reading, and its guarantee on shared passages."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, sentence
from wardline.llm import winnowing


def test_shared_passages_share_a_fingerprint_with_positions(spark):
    rng = random.Random(5)
    passage = " ".join(f"w{rng.random()}" for _ in range(winnowing.RUN + winnowing.WINDOW - 1))
    rows = [(i, f"{sentence(rng, 5 + i)} {passage} {sentence(rng, 40 - i)}") for i in range(30)]
    got = winnowing.winnow(spark.createDataFrame(rows, "doc_id long, text string"), "text", "marks").collect()
    shared = set.intersection(*[{m.hash for m in r.marks} for r in got])
    assert shared
    for r in got:
        words = r.text.split()
        assert all(0 <= m.position <= len(words) - winnowing.RUN for m in r.marks)
        assert [m.position for m in r.marks] == sorted(m.position for m in r.marks)
        gaps = [b.position - a.position for a, b in zip(r.marks, r.marks[1:])]
        assert max(gaps) <= winnowing.WINDOW


def test_the_rightmost_of_equal_hashes_is_chosen(spark):
    df = spark.createDataFrame([(" ".join(["same"] * 20),)], "text string")
    marks = winnowing.winnow(df, "text", "marks").first().marks
    assert [m.position for m in marks] == list(range(winnowing.WINDOW - 1, 17))


def test_edits_follow_the_next_document(spark):
    rows = documents()
    out = winnowing.fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).withColumns({
        "near": winnowing.likeness(F.col("fingerprint.hash"), F.col("edited_fingerprint.hash")),
        "mark": winnowing.digest("fingerprint")})
    got = {r.doc_id: r for r in out.collect()}
    texts = [(i, t or "") for i, t, *_ in rows]
    assert set(got) == {i for i, _ in texts}
    marks = {}
    for k, (i, text) in enumerate(texts):
        following = texts[(k + 1) % len(texts)][1]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert hashlib.sha256(got[i].edited.encode()).digest() == hashlib.sha256(edited.encode()).digest()
        assert 0 <= got[i].near <= 1
        assert marks.setdefault(text, got[i].mark) == got[i].mark
        if len(text) > 400:
            assert got[i].near > 0.4


def test_empty_and_single_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert winnowing.fingerprint_edits(empty).count() == 0
    one = spark.createDataFrame([(1, "only one text here", None, None, None)] * 2, SCHEMA)
    got = winnowing.fingerprint_edits(one).select(F.col("edited")).collect()
    assert [r.edited for r in got] == ["only one text " + "only"] * 2
