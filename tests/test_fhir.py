import json
from collections import Counter

from pyspark.sql import functions as F

from wardline.operators import fhir

from tests import fhir_reference as ref


def _obj(text):
    return json.loads(text)


def test_explode_resources_matches_brute_force(spark, sf_dir):
    got = fhir.explode_resources_job(spark, sf_dir).collect()
    want = ref.explode(sf_dir)
    g = Counter((r.source_file, r.line_no, r.entry_index, r.resource_type, r.resource_id,
                 json.dumps(_obj(r.resource), sort_keys=True)) for r in got)
    w = Counter((p, n, i, t, d, json.dumps(o, sort_keys=True)) for p, n, i, t, d, o in want)
    assert g == w
    # resources are compact JSON with the input's key order
    sample = {(r.source_file, r.line_no, r.entry_index): r.resource for r in got}
    for p, n, i, t, d, o in want:
        assert sample[(p, n, i)] == ref.compact(o)


def test_explode_resources_odd(spark, odd_dir):
    got = fhir.explode_resources_job(spark, odd_dir).count()
    assert got == len(ref.explode(odd_dir))


def test_flatten_patients(spark, sf_dir):
    got = sorted((r.source_file, r.line_no, r.id, r.gender, r.birth_date, r.family_name, r.given_name,
                  r.city, r.postal_code) for r in fhir.flatten_patients_job(spark, sf_dir).collect())
    want = []
    for p, n, i, t, d, o in ref.explode(sf_dir):
        if t != "Patient":
            continue
        name = (o.get("name") or [{}])[0] if isinstance(o.get("name"), list) else {}
        addr = o.get("address")
        a = addr[0] if isinstance(addr, list) and addr else (addr if isinstance(addr, dict) else {})
        given = name.get("given") or [None]
        want.append((p, n, o.get("id"), o.get("gender"), o.get("birthDate"), name.get("family"),
                     given[0], a.get("city"), a.get("postalCode")))
    assert got == sorted(want)


def test_select_staged_resources(spark, sf_dir):
    got = sorted((r.source_file, r.line_no, r.id, r.generated_ts) for r in
                 fhir.select_staged_resources_job(spark, sf_dir).collect())
    want = []
    for path, no, raw, text, utf8 in ref.ndjson_lines(sf_dir):
        if not utf8:
            continue
        ok, obj = ref.strict(text)
        if not ok or not isinstance(obj, dict):
            continue
        inner = obj.get("raw") if isinstance(obj.get("raw"), dict) else {}
        def get(k):
            return obj.get(k) if obj.get(k) is not None else inner.get(k)
        if get("resourceType") != "Encounter":
            continue
        meta = obj.get("meta") if isinstance(obj.get("meta"), dict) else {}
        gen = meta.get("generated")
        if gen is None:
            gen = (inner.get("meta") or {}).get("generated")
        want.append((path, no, get("id"), ref.utc(gen)))
    assert got == sorted(want)


def test_dedupe_resources(spark, sf_dir):
    got = {(r.resource_type, r.resource_id): r for r in fhir.dedupe_resources_job(spark, sf_dir).collect()}
    groups = {}
    for p, n, i, t, d, o in ref.explode(sf_dir):
        if d is None:
            continue
        groups.setdefault((t, d), []).append(o)
    assert set(got) == set(groups)
    for key, objs in groups.items():
        assert got[key].versions == len(objs)
        gens = [ref.utc((o.get("meta") or {}).get("generated")) for o in objs]
        best = max(g for g in gens if g is not None) if any(gens) else None
        assert got[key].generated_ts == best


def test_validate_ndjson(spark, sf_dir):
    got = sorted((r.path, r.line_no, r.error, r.bad_lines, r.checked_lines)
                 for r in fhir.validate_ndjson_files_job(spark, sf_dir).collect())
    per = {}
    for path, no, raw, text, utf8 in ref.ndjson_lines(sf_dir):
        err = None if utf8 else "utf8"
        if err is None and not ref.strict(text)[0]:
            err = "json"
        per.setdefault(path, []).append((no, err))
    want = []
    for path, rows in per.items():
        bad = [(n, e) for n, e in rows if e]
        for n, e in sorted(bad)[:5]:
            want.append((path, n, e, len(bad), len(rows)))
    assert got == sorted(want)


def test_ndjson_summary_names_every_file(spark):
    # Made-up files for the test: one clean, one with a bad line, one blank.
    files = spark.createDataFrame(
        [("a", "a.ndjson", bytearray(b'{"id": 1}\n')), ("b", "b.ndjson", bytearray(b'{"id": 1}\nnot json\n')),
         ("c", "c.ndjson", bytearray(b"\n\n"))], "path string, file_name string, content binary")
    got = fhir.ndjson_file_summary(files, fhir.ndjson_lines(files)).collect()
    assert sorted((r.path, r.bad_lines, r.checked_lines) for r in got) == [("a", 0, 1), ("b", 1, 2), ("c", 0, 0)]


def test_flatten_observation_values(spark, sf_dir):
    df = fhir.flatten_observations_job(spark, sf_dir)
    numeric = df.where(F.col("type") == "numeric").select("value").collect()
    assert numeric and all("." in r.value and len(r.value.split(".")[1]) == 1 for r in numeric)
    assert df.where(F.col("component_index").isNotNull()).count() > 0


def test_normalize_codes_round_trip(spark):
    names = spark.createDataFrame([(n,) for n, _ in fhir.CODE_SYSTEMS] + [("Local",)], "name string")
    back = names.select("name", fhir.system_name(fhir.system_uri(F.col("name"))).alias("b"),
                        fhir.system_uri(F.col("name")).alias("u")).collect()
    for r in back:
        if r.name == "Local":
            assert r.u == "Local"
        else:
            assert r.b == r.name
