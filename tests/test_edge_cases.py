"""Resources with missing parts; all rows are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from wardline.functions.columns import utc_timestamp
from wardline.functions.json import localize_resource
from wardline.operators import events, fhir
from wardline.session import new_run_dir
from wardline.sources import snapshots


def test_allergy_reactions_without_manifestation_give_nulls(spark):
    rows = [("AllergyIntolerance", json.dumps({"id": "a", "reaction": [{"severity": "mild", "manifestation": []}]}))]
    got = fhir.flatten_allergies(spark.createDataFrame(rows, "resource_type string, resource string")).first()
    assert (got.id, got.reaction1, got.severity1, got.reaction2) == ("a", None, "MILD", None)


def test_objects_with_entries_but_no_type_are_resources(spark):
    line = ("f", 1, "object", json.dumps({"id": "x", "entry": []}))
    lines = spark.createDataFrame([line], "path string, line_no long, kind string, text string")
    assert fhir.explode_resources(lines).count() == 1


def test_loinc_codings_without_code_go_to_results(spark):
    resource = json.dumps({"resourceType": "Observation", "status": "final",
                           "code": {"coding": [{"system": events.LOINC}]}})
    df = spark.createDataFrame([(resource,)], "resource string")
    topic = df.select(events.topic_for(F.col("resource"), F.lit("CreateResource")).alias("t")).first().t
    assert topic == events.DEFAULT_TOPICS["results_final"]


def test_a_time_of_day_is_no_timestamp(spark):
    df = spark.createDataFrame([("12:30",), ("2026-01-02T03:04:05Z",)], "t string")
    got = [r.x for r in df.select(utc_timestamp("t").alias("x")).collect()]
    assert got[0] is None and got[1] is not None


def test_patient_fields_of_other_types_are_null(spark):
    resource = json.dumps({"id": "p", "birthDate": 1980, "gender": {"code": "f"}, "name": [{"family": "Doe"}]})
    df = spark.createDataFrame([("f", 1, "Patient", resource)],
                               "source_file string, line_no long, resource_type string, resource string")
    got = fhir.flatten_patients(df).first()
    assert (got.id, got.birth_date, got.gender, got.family_name, got.city) == ("p", None, None, "Doe", None)


def test_null_meta_is_stamped(spark):
    df = spark.createDataFrame([('{"id":"p","meta":null}', "now")], "r string, s string")
    none = F.lit(None).cast("string")
    assert df.select(localize_resource("r", none, none, none, none, "s")).first()[0] == (
        '{"id":"p","meta":{"generated":"now"}}')


def test_a_failed_publish_leaves_the_table_before(spark, monkeypatch):
    root = new_run_dir(spark, "test_publish")
    snapshots.publish_snapshot(spark.range(3), root, "t")
    snapshots.publish_snapshot(spark.range(5), root, "t")
    assert snapshots.read_snapshot(spark, root, "t").count() == 5

    def stopped(*_):
        raise OSError("stopped before the switch")
    monkeypatch.setattr(snapshots, "_write_text", stopped)
    with pytest.raises(OSError):
        snapshots.publish_snapshot(spark.range(9), root, "t")
    assert snapshots.read_snapshot(spark, root, "t").count() == 5
