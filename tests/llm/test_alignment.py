"""Aligned tokens against a plain reading of both rows of tokens."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from wardline.llm import alignment
from wardline.llm.tokens import tokenizer_file


def plain_groups(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """The number of tokens of both sides up to each shared end."""
    ends = [{sum(map(len, side[:i + 1])): i + 1 for i in range(len(side))} for side in (a, b)]
    return [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]


def test_cuts_of_random_rows():
    rng = random.Random(2)
    for _ in range(2000):
        n = rng.randint(1, 40)
        share = rng.choice([0.1, 0.5, 0.95])
        a, b = ([e for e in range(1, n) if rng.random() < share] + [n] for _ in range(2))
        if rng.random() < 0.5:
            b = sorted(set(a) ^ {rng.randint(1, n)} | {n})
        cuts = [(0, 0)] + [(a.index(e) + 1, b.index(e) + 1) for e in sorted(set(a) & set(b))]
        assert alignment.odd_groups(a, b) == [(i, i2, j, j2) for (i, j), (i2, j2) in zip(cuts, cuts[1:])
                                              if (i2 - i, j2 - j) != (1, 1)]


ODD_TEXTS = ["</s> <|endoftext|> <0x41>", "a▁b", "你好 \U0001f600\U0001f600 é́", " " * 300 + "x", "  two", "\t\n\r\n",
             "éclair ﬁn Ａ", "x" * 500, "", None]


@pytest.mark.parametrize("held_pairs", [alignment.HELD_PAIRS, 50])
def test_links_match_a_plain_count(spark, monkeypatch, held_pairs):
    monkeypatch.setattr(alignment, "HELD_PAIRS", held_pairs)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 8)
    monkeypatch.setattr(alignment, "SLICE_BYTES", 3000)
    rows = [(r[0], r[1]) for r in documents(40)] + [(800 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(0, "again"), (None, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as a")
    aligned = alignment.align_documents(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    aligned = alignment.saved(aligned.selectExpr("*", "monotonically_increasing_id() as row"), "test")
    scored = alignment.score_links(aligned, held_pairs)
    out = aligned.join(scored, "row").collect()

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    piece = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
    want, per_pair = [], defaultdict(int)
    for doc_id, text in rows:
        a = tokenizer.encode(f" {text}", add_special_tokens=False)
        b = model.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in t) for t in a.tokens]
        b_bytes = [piece(model.id_to_piece(i)) for i in b]
        cuts = plain_groups(a_bytes, b_bytes) if text and b"".join(b_bytes) == f" {text}".encode() else []
        groups = [(a.ids[i:i2], b[j:j2]) for (i, j), (i2, j2) in zip([(0, 0), *cuts], cuts)]
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        for pair in links:
            per_pair[pair] += 1
        want.append((doc_id, ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups), links))
    highest = defaultdict(int)
    for (x, _), n in per_pair.items():
        highest[x] = max(highest[x], n)
    want = [(doc_id, text, sum(links.values()), sum(t for p, t in links.items() if per_pair[p] == highest[p[0]]),
             sum(t * per_pair[p] for p, t in links.items())) for doc_id, text, links in want]
    got = [(r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum) for r in out]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len(per_pair) > 50
    by_id = {r.doc_id: r.groups for r in out}
    assert by_id[800] and not by_id[801] and not by_id[808] and not by_id[809]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.align_documents_job(spark, str(tmp_path)).count() == 0
