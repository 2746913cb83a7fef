import json

from pyspark.sql import functions as F

from wardline.operators.fhir import ndjson_files
from wardline.plans import staging as st
from wardline.session import new_run_dir
from wardline.sources.tables import read_table

from tests import fhir_reference as ref


def test_bundle_ingest_laws(spark, sf_dir):
    raw = read_table(spark, sf_dir, "raw_files")
    rows = st.bundle_ingest(raw, stamp="2027-01-01T00:00:00Z").collect()
    files = [f for f in ref.raw_files(sf_dir) if f["file_name"].endswith(".json")
             and not f["file_name"].startswith(("practitioner", "hospital"))]
    readable = []
    for f in files:
        try:
            ok, obj = ref.strict(f["content"].decode("utf-8"))
        except UnicodeDecodeError:
            ok = False
        if ok:
            readable.append((f["path"], obj))
    readable.sort()
    want = {}
    for i, (path, obj) in enumerate(readable, start=1):
        entries = obj.get("entry") if isinstance(obj, dict) else None
        for k, e in enumerate(entries if isinstance(entries, list) else []):
            if isinstance(e, dict) and isinstance(e.get("resource"), dict):
                want[(path, k)] = (i, e["resource"])
    got = {(r.path, r.entry_index): r for r in rows}
    assert set(got) == set(want)
    per_file = {}
    for key, (i, res) in want.items():
        g = got[key]
        out = json.loads(g.resource)
        expected_city = (["Surrey"] * 50 + ["New Westminster"] * 25 + ["Coquitlam"] * 25)[(i - 1) % 100]
        assert g.city == expected_city
        meta = dict(res.get("meta") or {})
        meta.setdefault("generated", "2027-01-01T00:00:00Z")
        assert out["meta"] == meta
        addr = out.get("address")
        for a in (addr if isinstance(addr, list) else [addr] if isinstance(addr, dict) else []):
            assert a["city"] == expected_city and len(a["postalCode"]) == 6
            per_file.setdefault(key[0], set()).add(a["postalCode"])
        strip = {k: v for k, v in out.items() if k not in ("meta", "address")}
        assert strip == {k: v for k, v in res.items() if k not in ("meta", "address")}
    assert all(len(v) == 1 for v in per_file.values())


def test_stage_new_files_once(spark, sf_dir):
    root = new_run_dir(spark, "test_stage")
    files = ndjson_files(read_table(spark, sf_dir, "raw_files"), include_wrapped=False)
    first = sorted(st.stage_new_files(spark, files, root).collect())
    second = sorted(st.stage_new_files(spark, files, root).collect())
    assert first == second
    want = sorted((p, n, t) for p, n, raw, t, ok in ref.ndjson_lines(sf_dir, include_wrapped=False))
    assert [(r.source_file, r.line_no, r.raw) for r in first] == want


def test_stage_survives_uncommitted_batch(spark, sf_dir):
    root = new_run_dir(spark, "test_stage_crash")
    files = ndjson_files(read_table(spark, sf_dir, "raw_files"), include_wrapped=False)
    # A batch written without its manifest commit, as a stopped run leaves it.
    (spark.createDataFrame([("x", 1, "orphan")], "source_file string, line_no bigint, raw string")
     .write.parquet(f"{root}/staging/batch=orphan"))
    rows = st.stage_new_files(spark, files, root)
    assert rows.where(F.col("raw") == "orphan").count() == 0
    assert rows.count() == len(list(ref.ndjson_lines(sf_dir, include_wrapped=False)))


def test_materialize_patients_idempotent(spark, sf_dir):
    first = st.materialize_patients_job(spark, sf_dir)
    rows = {r.patient_id: r for r in first.collect()}
    # Latest version per id from a brute-force reading.
    best = {}
    for p, n, i, t, d, o in ref.explode(sf_dir):
        if t != "Patient" or not d:
            continue
        gen = ref.utc((o.get("meta") or {}).get("generated"))
        key = (gen is not None, gen or 0, ref.compact(o))
        if d not in best or key > best[d][0]:
            best[d] = (key, o)
    assert set(rows) == set(best)
    for pid, (key, o) in best.items():
        assert rows[pid].raw == key[2]


def test_materialize_rerun_changes_nothing(spark, sf_dir):
    from wardline.functions.json import file_lines
    root = new_run_dir(spark, "test_upsert")
    raw = read_table(spark, sf_dir, "raw_files")
    lines = file_lines(ndjson_files(raw)).select(F.col("path").alias("source_file"), "line_no",
                                                 F.col("text").alias("raw"))
    a = sorted(st.materialize_patients(spark, lines, root).collect())
    b = sorted(st.materialize_patients(spark, lines, root).collect())
    assert a == b


def test_fhir_batch_load_rerun(spark, sf_dir):
    root = new_run_dir(spark, "test_batch_load")
    raw = read_table(spark, sf_dir, "raw_files")
    a = sorted(st.fhir_batch_load(spark, raw, root).collect())
    b = sorted(st.fhir_batch_load(spark, raw, root).collect())
    assert a == b and len(a) > 0
    assert all(r.patient_id for r in a)


def test_one_resource_type_is_spread_over_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(st, "NDJSON_FILE_BYTES", 2000)
    rows = [(f"b{i % 3}.json", i, "Observation", json.dumps({"id": str(i), "note": "x" * 80})) for i in range(300)]
    resources = spark.createDataFrame(rows, "path string, entry_index int, resource_type string, resource string")
    st.write_ndjson(resources, str(tmp_path / "out"))
    files = list((tmp_path / "out/by_type/resource_type=Observation").glob("*.txt"))
    assert len(files) > 5 and max(f.stat().st_size for f in files) < 3 * 2000
    assert sorted(line for f in files for line in f.read_text().splitlines()) == sorted(r[3] for r in rows)
