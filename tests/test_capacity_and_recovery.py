"""Bed census, vaccination coverage and missed events."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wardline.operators import capacity, vaccination
from wardline.operators import events as ev
from wardline.plans import recovery
from wardline.session import new_run_dir
from wardline.sources.tables import read_tables


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_bed_census(spark, request, tables):
    duck = request.getfixturevalue("duck" if tables == "sf_dir" else "duck_odd")
    out = capacity.bed_census_job(spark, request.getfixturevalue(tables)).cache()
    assert assert_same_rows(out, duck.sql(capacity.BED_CENSUS_SQL)) > 0
    assert out.where("peak * 24 < bed_hours - 1e-6").count() == 0


def test_vaccination_coverage(spark, sf_dir, duck):
    duck.execute(f"CREATE OR REPLACE VIEW registry AS SELECT * FROM read_parquet('{os.path.join(sf_dir, 'registry.parquet')}')")
    assert assert_same_rows(vaccination.vaccination_coverage_job(spark, sf_dir),
                            duck.sql(vaccination.VACCINATION_COVERAGE_SQL)) > 0


def test_missed_events_and_their_recovery(spark, sf_dir):
    store, push = read_tables(spark, sf_dir, "fhir_resources", "push_messages")
    value = lambda text: json.dumps(json.loads(text), sort_keys=True)
    seen = {value(r.resource) for r in ev.resolve_notification_resources(ev.decode_notifications(push), store)
            .where("outcome = 'resolved'").collect()}
    topics = {(r.name, r.version_id): r.topic for r in ev.route_events(store).collect()}
    versions = {}
    for r in store.collect():
        versions.setdefault(r.name, {})[r.version_id] = value(r.resource)
    want = {}
    for name, own in versions.items():
        last = max(own)
        if topics[name, last] and own[last] not in seen:
            want[name] = (last, topics[name, last], "outdated" if seen & set(own.values()) else "never")
    missed = recovery.missed_events(store, push).cache()
    assert {r.name: (r.version_id, r.topic, r.state) for r in missed.collect()} == want and want

    root, some = new_run_dir(spark, "test_recovery"), missed.where(F.crc32("name") % 2 == 0)
    assert recovery.republish(store, some, root).count() == some.count()
    for _ in range(2):
        sent = recovery.republish(store, missed, root)
        assert sent.count() == sent.select("name").distinct().count() == len(want)
