"""Near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa

from tests.llm.rows import SCHEMA, documents, sentence
from wardline.llm import neardup
from wardline.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows: list[tuple]) -> dict:
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    rows = [(i, t) for i, t, *_ in documents()]
    for size, edits in ((120, 6), (30, 3), (12, 1), (8, 12)):
        base = sentence(rng, rng.randint(100, 200))
        rows += [(1000 + len(rows) * 7 % 5003, edited(rng, base, rng.randint(0, edits))) for _ in range(size)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = plain_components(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_links_hold_when_signatures_differ_much(spark):
    rng = random.Random(1831)       # gives a pair that differs in 32 of 80 parts
    text = sentence(rng, 150)
    docs = spark.createDataFrame([(1, text), (2, edited(rng, text, 5))], "doc_id long, text string")
    one, two = (r.signature for r in neardup.describe_documents(docs).orderBy("doc_id").collect())
    assert sum(x != y for x, y in zip(one, two)) == 32
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()} == {1: 1, 2: 1}


def test_sketches_never_rule_out_a_link(spark):
    rng = random.Random(3)
    base = sentence(rng, 150)
    texts = [edited(rng, base, k % 9) for k in range(60)] + [sentence(rng, 900), "one two", "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = neardup.describe_documents(docs).collect()
    sketch = {r.doc_id: sum((x % 2**64) << 64 * i for i, x in enumerate(r.parity)) for r in rows}
    sets = [shingles(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            assert (sketch[a] ^ sketch[b]).bit_count() <= len(sets[a] ^ sets[b])


def test_odd_tables(spark):
    assert neardup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (2, None), (None, "x")]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in got) == [
        (0, 1, 0, True), (1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True)]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(41)) and all(got[i] == 100 for i in range(100, 150))
    assert got[300] == got[200] == 200


def test_many_texts_are_hashed_in_little_memory():
    texts = [" ".join(f"w{i * k % 9973}" for k in range(400)) for i in range(1, 3001)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in neardup._describe(iter([batch]))) == 3000
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
