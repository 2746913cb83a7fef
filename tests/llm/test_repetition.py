"""Periodic runs against a plain comparison of all words a period apart."""

from __future__ import annotations

import random

import pytest

from tests.llm.rows import SCHEMA, documents, sentence
from wardline.llm import repetition


def plain_runs(words: list, least: int, power: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // power + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, power * period) and not any(
                    s <= start and s + n >= start + length for s, n, _ in found):
                found.append((start, length, period))
            start = end + 1
    return sorted((s, n, p) for s, n, p in found)


@pytest.mark.parametrize("least, power", [(24, 3), (6, 3), (2, 2)])
def test_runs_of_random_words(least, power):
    rng = random.Random(least)
    for _ in range(400):
        letters = rng.randint(1, 4)
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 40))]
        unit = [rng.randrange(letters) for _ in range(rng.randint(1, 8))]
        words[10:10] = unit * rng.randint(0, 6)
        assert repetition.find_runs(words, least, power) == plain_runs(words, least, power)


def repetitive_rows() -> list[tuple]:
    """Made-up texts with repeated passages, touching runs and odd white space."""
    rng = random.Random(8)
    rows = documents(40)
    unit = sentence(rng, 9)
    rows += [(700, " ".join([unit] * 5), None, None, None), (701, "ha " * 30 + sentence(rng, 30) + " ho" * 25, None, None, None),
             (702, "ha " * 30, None, None, None), (703, " \tha\n\x0b" * 24, None, None, None), (704, "Ha ha " * 20, None, None, None),
             (705, " ".join([sentence(rng, 8) + " ", unit + " "] * 2 + [unit + " "] * 3), None, None, None),
             (706, "ü\xa0ü " * 23, None, None, None), (707, " ".join(f"{unit} {sentence(rng, 3)}" for _ in range(4)), None, None, None)]
    return rows + [rows[0], rows[-2], rows[-2], (None, "a b " * 12, None, None, None)]


def test_whole_texts(spark):
    rows = repetitive_rows()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as runs")
    marked = repetition.mark_runs(docs)
    want, best = [], {}
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
        best[doc_id] = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in marked.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(bool(runs) for _, runs, _ in want) >= 8
    for r in repetition.summarise_runs(marked).collect():
        assert (r.start, r.length, r.period) == best[r.doc_id]
        assert r.exponent_milli == (None if r.start is None else 1000 * r.length // r.period)
    assert repetition.mark_runs(docs.where("false")).count() == 0
