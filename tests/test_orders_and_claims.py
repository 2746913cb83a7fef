"""Order facts that change dates, and the documents of claims."""

import datetime as dt
import json

import pytest

from tests.compare import assert_same_rows
from wardline.operators.claims import ClaimsRun
from wardline.plans import order_facts as of
from wardline.session import new_run_dir


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_facts_of_the_newest_versions(spark, request, tables):
    duck = request.getfixturevalue("duck" if tables == "sf_dir" else "duck_odd")
    assert assert_same_rows(of.order_facts_job(spark, request.getfixturevalue(tables)), duck.sql(of.ORDER_FACTS_SQL)) > 0


def test_a_new_version_rewrites_only_the_dates_it_touches(spark):
    # Made-up orders; the second version of "a" moves it by a day.
    def order(name, version, day, status="active"):
        resource = json.dumps({"resourceType": "ServiceRequest", "status": status, "authoredOn": day,
                               "subject": {"reference": "Patient/p"}})
        return (name, "ServiceRequest", name, version, dt.datetime(2026, 12, 1), resource)
    schema = ("name string, resource_type string, resource_id string, version_id long, last_updated timestamp, "
              "resource string")
    rows = [order("a", 1, "2026-12-01"), order("b", 1, "2026-12-02"), order("c", 1, "2026-12-03"), order("d", 1, None)]
    root = new_run_dir(spark, "test_orders")
    facts = lambda: {r.name: (str(r.event_date), r.versions) for r in of.read_order_facts(spark, root).collect()}
    of.update_order_facts(of.order_facts(spark.createDataFrame(rows, schema)), root)
    assert facts() == {"a": ("2026-12-01", 1), "b": ("2026-12-02", 1), "c": ("2026-12-03", 1), "d": ("None", 1)}
    rows.append(order("a", 2, "2026-12-02"))
    of.update_order_facts(of.order_facts(spark.createDataFrame(rows, schema)), root)
    assert facts() == {"a": ("2026-12-02", 2), "b": ("2026-12-02", 1), "c": ("2026-12-03", 1), "d": ("None", 1)}
    changed = of.read_snapshot(spark, root, "changed_order_dates").collect()
    assert sorted(str(r.event_date) for r in changed) == ["2026-12-01", "2026-12-02"]
    dates = {str(r.event_date): r.batch for r in of.read_snapshot(spark, root, "order_dates").collect()}
    assert set(dates) == {"2026-12-02", "2026-12-03", "None"} and dates["None"] == dates["2026-12-03"] < dates["2026-12-02"]
    of.update_order_facts(of.order_facts(spark.createDataFrame(rows, schema)), root)
    assert {str(r.event_date): r.batch for r in of.read_snapshot(spark, root, "order_dates").collect()} == dates
