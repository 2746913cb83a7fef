"""Spans found by blocks of days, and the notes built on them."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wardline.functions.intervals import spans_at
from wardline.operators import notes


def test_spans_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    start = dt.datetime(2012, 1, 1)
    time = lambda days: start + dt.timedelta(hours=rng.randrange(24 * days))
    points = [(i, rng.choice("ab"), time(5000)) for i in range(150)] + [(900, "a", None), (901, None, start), (902, "a", start)]
    spans = [(i, rng.choice("ab"), s, rng.choice([None, s, s + dt.timedelta(hours=5), time(6000), s + dt.timedelta(64)]))
             for i in range(150) for s in [time(5000)]] + [(900, "a", None, None), (901, "a", start, None)]
    found = spans_at(spark.createDataFrame(points, "p int, k string, t timestamp"),
                     spark.createDataFrame(spans, "s int, k string, b timestamp, e timestamp"), ["k"], "t", "b", "e")
    want = [(p, s) for p, k, t in points for s, k2, b, e in spans
            if k and k == k2 and t and b and b <= t and (e is None or e > t)]
    assert sorted((r.p, r.s) for r in found.collect()) == sorted(want)


@pytest.mark.parametrize("tables", ["plain", "odd"])
def test_notes_hold_all_they_list(spark, request, tables):
    folder = request.getfixturevalue("sf_dir" if tables == "plain" else "odd_dir")
    duck = request.getfixturevalue("duck" if tables == "plain" else "duck_odd")
    out = notes.visit_notes_job(spark, folder).cache()
    assert_same_rows(out.drop("insurance", "note"), duck.sql(notes.VISIT_NOTES_SQL))
    texts = F.concat("active_conditions", "active_medications", "new_conditions", "procedures", "prescriptions")
    missing = F.exists(texts, lambda t: ~F.contains("note", t)) | ~F.coalesce(F.contains("note", F.col("insurance")), F.lit(True))
    assert out.where(missing | ~F.coalesce(F.contains("note", F.col("age").cast("string")), F.lit(True))).count() == 0
    assert out.where("insurance = 'NO_INSURANCE'").count() < out.where("insurance is not null").count()
