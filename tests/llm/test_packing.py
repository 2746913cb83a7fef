"""Packing: ids as the tokenizers library gives them, whole and gapless."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, documents
from wardline.llm import packing


def test_pieces_hold_all_ids_in_few_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 40)     # several groups and rounds
    rows = documents(300) + documents(300)[:4] + [
        (9001, "<|endoftext|> 's x", None, None, None), (9002, "a" + " " * 1_000_000, None, None, None)]
    out = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), packing.tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    want = defaultdict(int)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    got, sequences = defaultdict(int), defaultdict(list)
    for r in out:
        got[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.05 * sum(r.length for r in out) / 1024 + 1


def test_no_group_outgrows_its_limit_when_little_fits_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 40)
    rounds, saved = [], packing.saved

    def counted(df, job):
        out = saved(df, job)
        rounds.append(out.count())
        return out
    monkeypatch.setattr(packing, "saved", counted)
    sizes = [520 + i % 480 for i in range(400)] + [30] * 20
    items = spark.createDataFrame(list(enumerate(sizes)), "id long, size long")
    places = packing.pack(items).collect()
    assert len(places) == 420 and len({r.sequence_id for r in places}) == 400
    assert rounds[0] == 420 and all(n <= 40 for n in rounds[1:])


def test_leftovers_of_groups_are_combined(spark):
    sizes = [1000] * 3000 + [700] * 5000 + [600, 650] + [300] * 3 + [500]
    left, most = packing.still_open(spark.createDataFrame(list(enumerate(sizes)), "id long, size long"), 1024)
    assert sorted(r.size for r in left.collect()) == [300, 300, 300, 500, 600, 650, 700, 700] and most == 8
    full = spark.createDataFrame([(1, 600), (2, 513)], "id long, size long")
    assert packing.still_open(full, 1024)[1] == 0


def test_best_fit_takes_the_tightest_room():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), packing.tokenizer_file()).count() == 0
