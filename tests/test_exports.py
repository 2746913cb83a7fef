import json
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from wardline.functions.ranking import sequence_by_group
from wardline.operators import exports as ex
from wardline.session import new_run_dir, shared_dir
from wardline.sources.snapshots import read_snapshot
from wardline.sources.tables import read_tables


def _tables(spark, folder):
    return read_tables(spark, folder, "patients", "encounters", "conditions", "observations", "procedures",
                       "medications")


def _documents(lines, by):
    """The JSON documents that ordered lines spell."""
    found = {}
    for r in sorted(lines.collect(), key=lambda r: (r[by] or "", r.seq)):
        found.setdefault(r[by], []).append(r.line)
    return {key: json.loads("".join(parts)) for key, parts in found.items()}


def test_bundles_hold_every_resource_once(spark, sf_dir):
    pat, enc, cond, obs, proc, med = _tables(spark, sf_dir)
    res = ex.fhir_resources(pat, enc, cond, obs, proc, med)
    bundles = _documents(ex.build_patient_bundles(res), "PATIENT")
    assert len(bundles) == pat.count()
    urls = Counter(e["request"]["url"] for b in bundles.values() for e in b["entry"])
    assert set(urls.values()) == {1}
    assert set(urls) == {f"{r.resource_type}/{r.resource_id}" for r in res.collect()}
    assert all(b["entry"][0]["resource"]["resourceType"] == "Patient" for b in bundles.values())
    sent = [json.loads(r.bundle) for r in ex.upload_requests(res, 200).collect()]
    assert max(len(b["entry"]) for b in sent) == 200
    assert Counter(e["request"]["url"] for b in sent for e in b["entry"]) == urls


def test_a_long_history_is_one_bundle(spark):
    # Made-up resources of one patient.
    rows = [("p", "Observation", f"o{i}", None, f'{{"id":"o{i}"}}') for i in range(2500)]
    res = spark.createDataFrame(rows, "PATIENT string, resource_type string, resource_id string, time timestamp, "
                                      "resource string")
    out = new_run_dir(spark, "test_bundles")
    ex.write_bundles(ex.build_patient_bundles(res.repartition(7)), out)
    files = sorted(Path(out.removeprefix("file:")).rglob("part-*.txt"))
    text = "".join(f.read_text() for f in files)
    assert len(json.loads(text)["entry"]) == 2500


def test_sharded_write_and_delivery(spark, sf_dir):
    out = ex.write_bundles_sharded_job(spark, sf_dir)
    assert out.agg(F.sum("bundles")).first()[0] == spark.read.parquet(f"{sf_dir}/patients.parquet").count()
    st = ex.deliver_bundles_job(spark, sf_dir)
    summary = ex.delivery_summary(st).first()
    assert summary.delivered + summary.failed == st.count() and summary.failed > 0


def test_bundles_take_less_room_than_their_text(spark, small_dir):
    room = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*") if f.is_file())
    text = ex.build_patient_bundles_job(spark, small_dir).agg(F.sum(F.length("line"))).first()[0]
    before = room()
    ex.write_bundles_sharded_job(spark, small_dir).collect()
    assert 0 < room() - before < text


def test_bundles_are_made_without_a_copy_of_the_records(spark, small_dir):
    files = lambda: sum(f.is_file() for f in Path(shared_dir(spark).removeprefix("file:")).rglob("*"))
    before = files()
    assert ex.build_patient_bundles_job(spark, small_dir).count() > 0
    assert files() == before


def test_large_groups_are_numbered_like_small_ones(spark):
    rows = spark.range(300).select(F.when(F.col("id") % 3 > 0, F.when(F.col("id") % 7 > 0, "a").otherwise("b")).alias("g"),
                                   (F.col("id") * 37 % 101).alias("v"))
    small = sequence_by_group(rows, ["g"], ["v"], unique=True)
    large = sequence_by_group(rows, ["g"], ["v"], unique=True, largest=90)
    order = lambda df: sorted(map(str, df.collect()))
    assert order(small) == order(large) and small.where("last").count() == 3


def test_delivery_retries(spark):
    calls = []

    def flaky(body):
        calls.append(body)
        return 503 if len(calls) % 2 else 201
    # Made-up bundle documents for the transport test.
    df = spark.createDataFrame([("b1", '{"resourceType":"Bundle"}')], "bundle_id string, bundle string")
    r = ex.deliver_bundles(df.coalesce(1), send=flaky, max_qps=100, dry_run=False).first()
    assert r.status == "ok" and r.attempts == 2


def test_directories(spark, sf_dir):
    found = _documents(ex.build_directories_job(spark, sf_dir), "kind")
    assert set(found) == {"organization", "practitioner", "group"}
    members = {m["entity"]["reference"] for m in found["group"]["member"]}
    assert members == {f"Patient/{r.Id}" for r in spark.read.parquet(f"{sf_dir}/patients.parquet").collect()}


def test_star_schema_extract_and_marts(spark, sf_dir):
    star = {r.table: r for r in ex.star_schema_job(spark, sf_dir).collect()}
    assert star["fact_visit"].rows == spark.read.parquet(f"{sf_dir}/encounters.parquet").count()
    root = star["dim_patient"].path.rsplit("/", 1)[0]
    ids = sorted(r.patient_id for r in read_snapshot(spark, root, "dim_patient").collect())
    assert ids == list(range(1, len(ids) + 1))
    files = {r.table: r for r in ex.payer_claims_extract_job(spark, sf_dir).collect()}
    assert set(files) == {"members", "coverages", "claim_lines", "hospitals", "practitioners"}
    lines = read_snapshot(spark, files["members"].path.rsplit("/", 1)[0], "claim_lines")
    assert lines.count() > 0 and lines.where(F.col("claim_patient_owes") < 0).count() == 0
    marts = {r.table: r.rows for r in ex.clinical_facts_job(spark, sf_dir).collect()}
    assert len(marts) == 6 and all(marts.values())


def test_star_schema_keeps_ids_over_runs(spark, small_dir, odd_dir):
    def ids(run):
        root = run.first().path.rsplit("/", 1)[0]
        return root, {d: {r[0]: r[1] for r in read_snapshot(spark, root, d).select(key, name).collect()}
                      for d, key, name in (("dim_patient", "Id", "patient_id"), ("dim_drug", "code", "drug_id"))}
    root, before = ids(ex.star_schema_job(spark, small_dir))
    _, after = ids(ex.star_schema_job(spark, odd_dir, root))
    for dim, known in before.items():
        assert known.items() <= after[dim].items()
        assert sorted(after[dim].values()) == list(range(1, len(after[dim]) + 1))
    assert len(after["dim_patient"]) > len(before["dim_patient"])


def test_charts_hold_every_entry(spark, sf_dir):
    charts = ex.chart_summaries_job(spark, sf_dir)
    pat, *facts = _tables(spark, sf_dir)
    assert charts.where("line like '  %'").count() == sum(t.count() for t in facts)
    first = charts.where("seq = 1")
    assert first.count() == pat.count() and first.where("section <> 'PATIENT'").count() == 0


def test_export_and_upload(spark, sf_dir):
    st = ex.export_and_upload(spark, sf_dir, new_run_dir(spark, "test_export"))
    assert st.where(F.col("status") != "parsed").count() == 0


def test_an_export_trims_once_and_copies_no_bundle_records(spark, small_dir):
    made = lambda job: set(Path(shared_dir(spark).removeprefix("file:")).glob(f"wardline/{job}/*"))
    sequences, trimmed = made("sequences"), made("trimmed")
    assert ex.export_and_upload_job(spark, small_dir).count() > 0
    assert len(made("trimmed") - trimmed) == 5
    assert not any("resource_type" in spark.read.parquet(str(f)).columns for f in made("sequences") - sequences)


def test_repeated_records_give_one_entry(spark, small_dir):
    tables = _tables(spark, small_dir)
    once = ex.build_patient_bundles(ex.fhir_records(*tables))
    twice = ex.build_patient_bundles(ex.fhir_records(*[t.unionByName(t) for t in tables]))
    assert sorted(once.collect()) == sorted(twice.collect())
