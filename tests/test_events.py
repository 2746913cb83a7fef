import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wardline.operators import events as ev


def _store(folder):
    rows = pq.read_table(f"{folder}/fhir_resources.parquet").to_pylist()
    latest = {}
    for r in sorted(rows, key=lambda r: r["version_id"]):
        latest[r["name"]] = r["resource"]
    return rows, latest


def _push(folder):
    return pq.read_table(f"{folder}/push_messages.parquet").to_pylist()


def _observation(status="final", category=None, system=None, code=None):
    return {"resourceType": "Observation", "status": status,
            "category": [{"coding": [{"system": "http://hl7.org/fhir/observation-category", "code": category}]}],
            "code": {"coding": [{"system": system, "code": code}]}}


def _encounter(status, kind):
    return {"resourceType": "Encounter", "status": status, "class": {"code": kind}}


# Made-up resources with the action that changed them and the topic they belong to.
ROUTES = [
    (_observation(category="laboratory"), "CreateResource", "results.final.v1"),
    (_observation("Preliminary", "Laboratory"), "CreateResource", "results.prelim"),
    (_observation(system="HTTP://LOINC.ORG", code="8867-4"), "CreateResource", "results.final.v1"),
    (_observation(system="http://loinc.org", code="718-7"), "CreateResource", "results.final.v1"),
    (_observation(system="http://loinc.org", code="8867-4"), "CreateResource", "rpm.observation.created"),
    (_observation("amended", "vital-signs"), "CreateResource", "rpm.observation.created"),
    (_observation(category="survey"), "CreateResource", None),
    (_encounter("arrived", "emer"), "CreateResource", "ed.triage"),
    (_encounter("finished", "EMER"), "UpdateResource", None),
    (_encounter("in-progress", "IMP"), "CreateResource", "adt.admit"),
    (_encounter("Arrived", "IMP"), "UpdateResource", "adt.transfer"),
    (_encounter("completed", "IMP"), "UpdateResource", "adt.discharge"),
    (_encounter("arrived", "AMB"), "CreateResource", None),
    ({"resourceType": "Appointment", "status": "cancelled"}, "UpdateResource", "scheduling.created"),
    ({"resourceType": "Appointment", "status": "Booked"}, None, "scheduling.created"),
    ({"resourceType": "Appointment", "status": "cancelled"}, None, None),
    ({"resourceType": "ServiceRequest"}, None, "orders.created"),
    ({"resourceType": "MedicationRequest"}, None, "meds.ordered"),
    ({"resourceType": "MedicationAdministration"}, None, "meds.administered"),
    ({"resourceType": "Procedure"}, None, "procedures.performed"),
    ({"resourceType": "DocumentReference"}, None, "notes.created"),
    ({"resourceType": "Patient"}, "CreateResource", None),
]


def test_topics_of_example_resources(spark):
    rows = [(i, json.dumps(resource), action) for i, (resource, action, _) in enumerate(ROUTES)]
    df = spark.createDataFrame(rows, "i int, resource string, action string")
    got = {r.i: r.t for r in df.select("i", ev.topic_for(F.col("resource"), F.col("action")).alias("t")).collect()}
    assert got == {i: topic for i, (_, _, topic) in enumerate(ROUTES)}


def _topics(spark, resources):
    """Topics of (resource text, action) pairs, by the routing tested above."""
    df = spark.createDataFrame(sorted(resources, key=str), "resource string, action string")
    return {(r.resource, r.action): r.t for r in df.select(
        "*", ev.topic_for(F.col("resource"), F.col("action")).alias("t")).collect()}


def test_route_events(spark, sf_dir):
    rows, _ = _store(sf_dir)
    got = {(r.name, r.version_id): r.topic for r in ev.route_events_job(spark, sf_dir).collect()}
    assert set(got) == {(r["name"], r["version_id"]) for r in rows}
    assert len({t for t in got.values() if t}) == 13


def test_validate_event_contract(spark, sf_dir):
    out = ev.validate_event_contract_job(spark, sf_dir)
    assert out.where(~F.col("valid")).count() == 0
    # A made-up envelope breaking several rules at once.
    bad = spark.createDataFrame([
        ('{"event_id":"e","topic":"t","occurred_at":"2025","published_at":"2026-01-01T00:00:00Z",'
         '"resource_type":"Observation","resource":{"a":1},"provenance":{"source_system":"s","logic_id":"l"},'
         '"sequence":-1,"extra_field":1}',)], "json string")
    v = ev.validate_event_contract(bad).collect()[0]
    assert v.violations == ["extra:extra_field", "format:occurred_at", "missing:provenance.inputs_span",
                            "range:sequence", "type:resource"]


def test_parse_events_never_raises(spark, sf_dir):
    df = ev.parse_events_job(spark, sf_dir)
    assert df.count() == ev.build_envelopes_job(spark, sf_dir).count()
    assert df.where("resource_ok").count() == df.count()


def test_event_replay_monotone(spark, sf_dir):
    rows = ev.event_replay_job(spark, sf_dir).orderBy("replay_seq").collect()
    assert [r.replay_seq for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.publish_at <= b.publish_at for a, b in zip(rows, rows[1:]))


def test_stage_times_and_turnaround(spark, sf_dir):
    st = ev.inpatient_stage_times_job(spark, sf_dir).collect()
    assert st and all(r.versions >= 1 for r in st)
    lt = ev.lab_turnaround_job(spark, sf_dir).collect()
    assert lt and all(r.turnaround_minutes <= 7 * 24 * 60 for r in lt)


def test_stage_times_sql(spark, sf_dir, duck):
    from tests.compare import assert_same_rows
    assert_same_rows(ev.inpatient_stage_times_job(spark, sf_dir), duck.sql(ev.INPATIENT_STAGE_TIMES_SQL))
    assert_same_rows(ev.lab_turnaround_job(spark, sf_dir), duck.sql(ev.LAB_TURNAROUND_SQL))


def test_one_python_step_judges_both_texts_of_a_notification(spark, capsys):
    push = spark.createDataFrame([("a", 1, "{}")], "push_id string, delivery_attempt int, body string")
    ev.decode_notifications(push).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
