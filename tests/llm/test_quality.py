"""Quality measures against a plain reading of the same texts."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.rows import SCHEMA, documents
from wardline.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_reading(spark):
    rows = documents()
    got = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        counts = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, text
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.kept and r.base_failed)


def test_rules_compile_to_the_names_of_broken_ones(spark):
    rows = [(1, 5.0, None), (2, 0.5, 3.0), (3, 9.0, 9.0)]
    df = spark.createDataFrame(rows, "id int, a double, b double")
    rules = [quality.Rule("a_range", "a", 1.0, 8.0), quality.Rule("b_high", "b", None, 5.0)]
    got = {r.id: r.broken for r in df.withColumn("broken", quality.compile_rules(rules)).collect()}
    assert got == {1: [], 2: ["a_range"], 3: ["a_range", "b_high"]}


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], SCHEMA).selectExpr("*", "1 as n_words", "'x' as kept")
    out = quality.judge_documents(df)
    assert out.count() == 0 and out.columns.count("kept") == 1


def test_clean_prose_is_kept_and_junk_is_not(spark):
    clean = " ".join(["the river and the garden of the quiet town", "is narrow in winter but a market",
                      "for timber opens to all who walk from the harbour"])
    junk = " ".join(f"{w}###" for w in clean.split())
    got = quality.judge_documents(spark.createDataFrame([(1, clean), (2, junk)], "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in got.collect()} == {1: True, 2: False}
