"""The mix: targets by water filling, a true permutation, whole results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents
from wardline.llm import mixing


def plain_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        level = rest / max(sum(weight[s] for s in names if s not in full), 1e-9)
        target = {s: 2 * sizes[s] if s in full else level * weight[s] for s in names}
        above = {s for s in names if s not in full and target[s] > 2 * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_match_repeated_sharing(spark):
    for sizes in ({"a": 100, "b": 5000, "c": 70, "é": 900, None: 40}, {"a": 10}, {"x": 0, "y": 5, "z": 5}):
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.set_targets(df).collect()}
        want = plain_targets(sizes)
        assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in sizes), (got, want)


def test_permutations_reach_every_place(spark):
    for size in (1, 2, 7, 1000):
        got = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(9)).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(size))
        assert size < 100 or sum(r.p == i for i, r in enumerate(got)) < 20


def test_taken_words_follow_the_targets(spark, tmp_path):
    rows = documents(400)
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = mixing.mix_sources_job(spark, str(tmp_path)).collect()
    again = mixing.mix_sources_job(spark, str(tmp_path)).collect()
    assert sorted(got) == sorted(again)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    source = {i: s for i, _, _, s, _ in rows}
    assert {r.doc_id: r.size for r in got} == size and len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    for s in taken:
        assert abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS, (s, taken[s], target[s])


def test_drawn_text_has_the_taken_words(spark):
    rows = documents(50) + documents(50)[:3]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as start", "'x' as epoch", "2 as source_id")
    out = mixing.mixed_documents(docs).collect()
    assert out and out[0].asDict().keys() == docs.first().asDict().keys()
    texts = {i: t for i, t, *_ in rows}
    for r in out:
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    mixed, whole = sum(words(r.text) for r in out), sum(words(t) for _, t, *_ in rows)
    assert abs(mixed - 1.5 * whole) < 5 * mixing.BLOCK_WORDS
    assert max(Counter(r.doc_id for r in out).values()) >= 2


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert mixing.mix_sources_job(spark, str(tmp_path)).count() == 0
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
