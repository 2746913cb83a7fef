"""Archives: an exact round trip, with revisits for equal pages."""

from __future__ import annotations

import base64
import hashlib
import random

from tests.llm.rows import documents, sentence
from wardline.llm import archives


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://example.org/{i}é x" if i % 5 else None, t) for i, t, *_ in documents(80)]
    rows += [(None, "http://example.org/null", "alone"), (5000, None, rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = archives.write_archives(pages, str(tmp_path / "out"))
    got = archives.read_archives(files).collect()
    assert files.agg({"records": "sum"}).first()[0] == len(got) == len(rows)
    first = {}
    for page_id, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(html or "", page_id)
    html_of = {i: (t or "").encode() for i, _, t in rows}
    for r in got:
        html = html_of[r.page_id]
        assert r.payload_bytes == len(html)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        stored = first[html.decode()] == r.page_id
        assert (r.record_type, r.refers_to) == (
            ("response", None) if stored else ("revisit", first[html.decode()]))
        assert r.payload == (html if stored else None)


def test_short_pages_can_all_be_stored(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")],
                                  "page_id long, url string, html string")
    got = archives.read_archives(archives.write_archives(pages, str(tmp_path / "out"), least_bytes=3)).collect()
    assert {r.page_id: r.record_type for r in got} == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    empty = archives.read_archives(archives.write_archives(pages.where("false"), str(tmp_path / "none")))
    assert empty.count() == 0


def test_long_pages_count_for_the_dictionary(spark):
    rng = random.Random(5)
    pages = spark.createDataFrame([(sentence(rng, 12000),) for _ in range(40)], "html string")
    assert pages.where(f"octet_length(html) <= {archives.SAMPLE_PAGE_BYTES}").count() == 0
    assert archives.build_dictionary(pages)
