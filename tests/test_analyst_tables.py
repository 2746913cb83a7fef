"""Symptoms, audits, laboratory reports, referrals and payer files."""

import datetime as dt
import json

import pytest

from wardline.operators import audits, providers, referrals, symptoms
from wardline.plans import payer_files

from tests.compare import assert_same_rows

CASES = [
    (symptoms.symptom_burden_job, symptoms.SYMPTOM_BURDEN_SQL),
    (audits.concept_rollup_job, audits.CONCEPT_ROLLUP_SQL),
    (referrals.ed_referrals_job, referrals.ED_REFERRALS_SQL),
    (providers.assign_best_provider_job, providers.ASSIGN_BEST_PROVIDER_SQL),
    (payer_files.payer_network_job, payer_files.PRACTITIONERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert assert_same_rows(job(spark, sf_dir), duck.sql(sql)) > 0


def test_condition_symptoms(spark):
    # Made-up readings for the test.
    day = dt.datetime
    readings = spark.createDataFrame(
        [("p", "flu", "Fever ", 30, day(2026, 11, 2), None), ("p", "flu", "fever", 20, day(2026, 11, 1), None),
         ("p", "flu", "fever", 20, day(2026, 11, 1), None), ("p", "flu", "cough", None, day(2026, 11, 1), None),
         ("p", "flu", "ache", 5, day(2026, 12, 1), None), ("p", "cold", "ache", 7, day(2026, 11, 1), None)],
        "PATIENT string, CONDITION string, SYMPTOM string, SEVERITY int, ONSET timestamp, RESOLVED timestamp")
    conditions = spark.createDataFrame(
        [("p", "flu", dt.date(2026, 11, 1), dt.date(2026, 11, 5)), ("q", "flu", dt.date(2026, 11, 1), None)],
        "PATIENT string, CODE string, START date, STOP date")
    people = spark.createDataFrame([("p", dt.date(2000, 11, 3))], "Id string, BIRTHDATE date")
    got = {r.PATIENT: r for r in symptoms.condition_symptoms(conditions, readings, people).collect()}
    assert [(s.symptom, s.severities) for s in got["p"].symptoms] == [("fever", [20, 30])]
    assert (got["p"].age_start, got["p"].age_end, got["p"].symptom_count) == (25, 26, 1)
    assert (got["q"].symptoms, got["q"].symptom_count, got["q"].age_start) == ([], 0, None)


def test_audit_counts_failing_rows(spark, sf_dir, duck):
    got = {(r.table_name, r.check): (r.rows, r.failed) for r in audits.warehouse_audit_job(spark, sf_dir).collect()}
    assert len(got) == 23
    for table in audits.AUDITED:
        rows, distinct = duck.sql(
            f"SELECT (SELECT count(*) FROM {table}), count(*) FROM (SELECT DISTINCT * FROM {table})").fetchall()[0]
        assert got[table, "repeat"] == (rows, rows - distinct)
        lost = duck.sql(f"SELECT count(*) FROM {table} WHERE PATIENT NOT IN (SELECT Id FROM patients)").fetchall()[0][0]
        assert got[table, "no_patient"] == (rows, lost)
    late = duck.sql("""SELECT count(*) FROM observations o JOIN patients p ON p.Id = o.PATIENT
        LEFT JOIN encounters e ON e.Id = o.ENCOUNTER
        WHERE CAST(o.DATE AS DATE) > p.DEATHDATE AND coalesce(e.CODE, '') <> '308646001'""").fetchall()[0][0]
    assert got["observations", "after_death"][1] == late


def test_members_keep_every_person_and_coverage(spark, sf_dir, duck):
    rows = payer_files.payer_members_job(spark, sf_dir).collect()
    people, covers = duck.sql(
        "SELECT (SELECT count(*) FROM patients), (SELECT count(DISTINCT enrol_id) FROM enrolments)").fetchall()[0]
    assert sum(r.coverage_id is not None for r in rows) == covers
    assert len({r.member_id for r in rows if r.birth_date}) == people
    assert all((r.status is None) == (r.coverage_id is None) for r in rows)
