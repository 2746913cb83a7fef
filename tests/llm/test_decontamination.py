"""Benchmark passages against a plain search through all windows."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.rows import SCHEMA, documents, sentence
from wardline.llm import decontamination as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text: str | None, items: list[tuple]) -> tuple[int, set[int], list[str]]:
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        width = min(10, len(item))
        for i in range(len(item) - width + 1 if item else 0):
            for at in range(len(own) - width + 1):
                if own[at:at + width] == item[i:i + width]:
                    hit.update(range(at, at + width))
                    found |= {str(item_id)} - {"None"}
    return len(own), hit, sorted(found)


@pytest.fixture
def tables(spark):
    """Made-up items, some of whose passages are put into documents."""
    rng = random.Random(5)
    items = [(i, sentence(rng, 25)) for i in range(12)]
    items += [(12, items[3][1]), (12, None), (13, ""), (14, "Ünique? Zebra-stripes, 42"), (None, sentence(rng, 30)), (15, " .,!")]
    rows = documents(40)
    for i in range(0, 40, 2):
        doc_id, text, *rest = rows[i]
        item = items[i % len(items)][1] or ""
        part = " ".join(item.split()[rng.randint(0, 12):])
        rows[i] = (doc_id, f"{text} ({part.upper() if i % 4 else part}) {text}", *rest)
    rows += [(900, "see the ünique ZEBRA: stripes 42, again Ünique zebra stripes 42", None, None, None),
             (901, None, None, None, None), rows[0], rows[0], (None, items[0][1], None, None, None)]
    return (rows, items, spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as spans", "2 as mark"),
            spark.createDataFrame(items, "item_id int, text string"))


@pytest.mark.parametrize("set_bytes", [dec.SET_BYTES, 3000])
def test_passages_match_a_plain_search(tables, set_bytes):
    rows, items, docs, benchmark = tables
    out = dec.find_passages(docs, benchmark, set_bytes=set_bytes).withColumn("n_hit", dec.words_in("spans")).collect()
    want = [(doc_id, *plain_search(text, items)) for doc_id, text, *_ in rows]
    hits = {i for r in out for s in r.spans for i in range(s["first"], s.end)}
    assert hits
    got = [(r.doc_id, r.n_words, {i for s in r.spans for i in range(s["first"], s.end)}, r["items"]) for r in out]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(r.n_hit == len(g[2]) for r, g in zip(out, got))


def test_removal_leaves_other_words_and_columns_alone(tables):
    rows, items, docs, benchmark = tables
    clean = dec.remove_benchmark(docs, benchmark)
    assert clean.columns == docs.columns
    want = []
    for doc_id, text, *_ in rows:
        _, hit, _ = plain_search(text, items)
        want.append((doc_id, [w for i, w in enumerate(words(text)) if i not in hit]))
    assert sorted([(r.doc_id, words(r.text)) for r in clean.collect()], key=repr) == sorted(want, key=repr)
    whole = dec.remove_benchmark(docs, benchmark, whole=True).collect()
    assert sorted([r.doc_id for r in whole]) == sorted(r[0] for r in rows if not plain_search(r[1], items)[1])


def test_empty_tables(tables):
    _, _, docs, benchmark = tables
    assert dec.find_passages(docs.where("false"), benchmark).count() == 0
    out = dec.find_passages(docs, benchmark.where("false")).collect()
    assert len(out) == docs.count() and not any(r.spans for r in out)
