"""Master patient index against a brute-force reading of the same records."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from wardline.functions.components import smallest_reachable
from wardline.plans import patient_index


def people_of(records):
    """All pairs of records, compared one by one."""
    def text(v):
        return (v or "").strip(" ").lower() or None

    def day(v):
        try:
            return date.fromisoformat((v or "").strip(" ")) if len((v or "").strip(" ")) == 10 else None
        except ValueError:
            return None

    rows = sorted((i, text(r["FIRST"]), text(r["LAST"]), day(r["BIRTHDATE"]), text(r["CITY"]), r["CITY"])
                  for i, r in records)
    person = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                same = [a[k] is not None and a[k] == b[k] for k in (1, 2, 3, 4)]
                if same[0] and sum(same[1:]) >= 2 and person[a[0]] < person[b[0]]:
                    person[b[0]], changed = person[a[0]], True
    out = {}
    for i, *_ in rows:
        own = [r for r in rows if person[r[0]] == person[i]]
        out[i] = (person[i], len(own), next((r[3] for r in own if r[3]), None),
                  next((r[5].strip(" ") for r in own if r[4]), None))
    return out


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_index_matches_all_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = pq.read_table(f"{folder}/registry.parquet", columns=["record_id", "IDENTITY"]).to_pylist()
    want = people_of([(r["record_id"], r["IDENTITY"]) for r in rows if r["IDENTITY"]])
    got = {r.identity_id: (r.person_id, r.records, r.birth_date, r.city)
           for r in patient_index.master_patient_index_job(spark, folder).collect()}
    assert got == want and any(n > 1 for _, n, *_ in got.values())


def test_case_and_blanks_change_nothing_and_gaps_match_nothing(spark):
    # Made-up people for the test.
    rows = [(5, "Ann", "Lee", "1990-02-03", None), (3, " ANN", "lee ", " 1990-02-03", "Hull"),
            (9, "ann", None, "1990-02-03", "hull "), (11, "Ann", "", "1990-02-30", ""), (12, "ann", " ", "1990-02-30", None)]
    table = spark.createDataFrame([(i, None, tuple(v)) for i, *v in rows],
                                  "record_id long, PATIENT string, IDENTITY struct<FIRST:string,LAST:string,BIRTHDATE:string,CITY:string>")
    matched = patient_index.match_identities(patient_index.identity_records(table)).cache()
    assert {r.identity_id: r.person_id for r in matched.collect()} == {5: 3, 3: 3, 9: 3, 11: 11, 12: 12}
    merged = {r.person_id: r for r in patient_index.merge_people(matched).collect()}
    assert merged[3].asDict() == {"person_id": 3, "records": 3, "first": "ANN", "last": "lee",
                                  "birth_date": date(1990, 2, 3), "city": "Hull"}
    assert matched.limit(0).count() == patient_index.match_identities(
        patient_index.identity_records(table.limit(0))).count() == 0


def test_long_chains_and_large_groups_end_at_the_smallest_member(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    chain = [(order[i + k], f"link {i}") for i in range(59) for k in (0, 1)]
    crowd = [(i, "crowd") for i in range(100, 400)]
    table = spark.createDataFrame(chain + crowd, "member long, group string")
    assert {r.member: r.root for r in smallest_reachable(table).collect()} == {
        **{i: 0 for i in range(60)}, **{i: 100 for i in range(100, 400)}}
