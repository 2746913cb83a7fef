"""FHIR export files as tables: lines, resources and flattened clinical rows.

Export folders hold patient bundles (``*.json``), NDJSON files with one
resource per line, and wrapped NDJSON (``{"raw": resource}`` per line). The
input here is a file table in the ``raw_files`` layout (``path``,
``file_name``, ``content``, ...), which :func:`wardline.sources.tables.read_export_folder`
also produces from a folder. JSON validity is decided strictly (see
:mod:`wardline.functions.json`); field access uses Spark's JSON functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import strip_reference, utc_timestamp
from wardline.functions.json import file_lines, json_kind, string_at
from wardline.session import new_run_dir
from wardline.sources.snapshots import publish_snapshot
from wardline.sources.tables import read_table

SKIPPED_BUNDLE_PREFIXES = ("practitioner", "hospital")


def _j(text: str | Column, path: str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.get_json_object(t, path)


def _is_object(text: Column) -> Column:
    """True when ``text`` is a JSON object (any field types)."""
    return F.from_json(text, "map<string,string>").isNotNull() & F.trim(text).startswith("{")


def ndjson_files(raw_files: DataFrame, include_wrapped: bool = True) -> DataFrame:
    files = raw_files.where(F.col("file_name").endswith(".ndjson"))
    if not include_wrapped:
        files = files.where(~F.col("file_name").endswith("-wrapped.ndjson"))
    return files


def bundle_files(raw_files: DataFrame, directories: bool = False) -> DataFrame:
    """Patient bundle files: ``*.json`` not starting with a directory prefix.
    With ``directories``, practitioner and hospital files too."""
    if directories:
        return raw_files.where(F.col("file_name").endswith(".json"))
    starts = None
    for p in SKIPPED_BUNDLE_PREFIXES:
        c = F.col("file_name").startswith(p)
        starts = c if starts is None else starts | c
    return raw_files.where(F.col("file_name").endswith(".json") & ~starts)


def ndjson_lines(raw_files: DataFrame, include_wrapped: bool = True) -> DataFrame:
    """Non-blank lines of the NDJSON files (see :func:`file_lines`)."""
    return file_lines(ndjson_files(raw_files, include_wrapped))


def explode_resources(lines: DataFrame) -> DataFrame:
    """One row per FHIR resource found on NDJSON lines.

    A line must be a JSON object. An object whose ``raw`` key holds an object
    is replaced by that object. A Bundle with an ``entry`` array yields each
    entry's non-null resource object (not itself); any other object yields
    itself when it has a ``resourceType`` or an ``id``.
    """
    objs = lines.where(F.col("kind") == "object")
    raw_obj = _j("text", "$.raw")
    wrapped = F.from_json(F.col("text"), "struct<raw: map<string,string>>")["raw"].isNotNull()
    doc = F.when(wrapped, raw_obj).otherwise(_j("text", "$"))
    objs = objs.select(F.col("path").alias("source_file"), "line_no", doc.alias("_doc"))
    shape = F.from_json("_doc", "struct<resourceType: string, entry: array<string>>")
    objs = objs.withColumn("_shape", shape)
    is_bundle = F.coalesce((F.col("_shape.resourceType") == "Bundle") & F.col("_shape.entry").isNotNull(),
                           F.lit(False))
    bundles = (objs.where(is_bundle)
               .select("source_file", "line_no", F.posexplode("_shape.entry").alias("entry_index", "_entry"))
               .withColumn("resource", _j("_entry", "$.resource"))
               .where(F.from_json("_entry", "struct<resource: map<string,string>>")["resource"].isNotNull())
               .select("source_file", "line_no", F.col("entry_index").cast("int").alias("entry_index"),
                       "resource"))
    keys = F.json_object_keys("_doc")
    singles = (objs.where(~is_bundle & (F.array_contains(keys, "resourceType") | F.array_contains(keys, "id")))
               .select("source_file", "line_no", F.lit(None).cast("int").alias("entry_index"),
                       F.col("_doc").alias("resource")))
    return (bundles.unionByName(singles)
            .select("source_file", "line_no", "entry_index",
                    _j("resource", "$.resourceType").alias("resource_type"),
                    _j("resource", "$.id").alias("resource_id"), "resource"))


def readable_bundles(raw_files: DataFrame, directories: bool = False) -> DataFrame:
    """Bundle files with ``readable``: valid UTF-8 holding exactly one JSON value."""
    files = bundle_files(raw_files, directories).select("path", "content")
    text = F.col("content").cast("string")
    return files.select(
        "path", text.alias("text"),
        (F.is_valid_utf8(F.col("content")) & json_kind(text).isNotNull()).alias("readable"))


def bundle_entries(raw_files: DataFrame) -> DataFrame:
    """Entry resources of readable patient bundles: ``path``, ``entry_index``,
    ``resource_type``, ``resource_id``, ``resource``."""
    return entry_resources(readable_bundles(raw_files))


def entry_resources(bundles: DataFrame) -> DataFrame:
    """Entry resources of the readable ones among ``readable_bundles``."""
    ok = bundles.where("readable")
    entries = ok.select("path", F.posexplode(
        F.from_json("text", "struct<entry: array<string>>")["entry"]).alias("entry_index", "_entry"))
    return (entries
            .where(F.from_json("_entry", "struct<resource: map<string,string>>")["resource"].isNotNull())
            .select("path", F.col("entry_index").cast("int").alias("entry_index"),
                    _j("_entry", "$.resource").alias("resource"))
            .select("path", "entry_index", _j("resource", "$.resourceType").alias("resource_type"),
                    _j("resource", "$.id").alias("resource_id"), "resource"))


def file_resources(raw_files: DataFrame) -> DataFrame:
    """Resources of NDJSON lines and of readable bundle files together:
    ``source``, ``resource_type``, ``resource_id``, ``resource``."""
    lines = explode_resources(ndjson_lines(raw_files)).select(
        F.col("source_file").alias("source"), "resource_type", "resource_id", "resource")
    bundles = bundle_entries(raw_files).select(
        F.col("path").alias("source"), "resource_type", "resource_id", "resource")
    return lines.unionByName(bundles)


def _first_code(concept: str) -> tuple[Column, Column, Column]:
    """code, system and display-else-text of ``concept``'s first coding."""
    return (_j("resource", f"{concept}.coding[0].code"),
            _j("resource", f"{concept}.coding[0].system"),
            F.coalesce(_j("resource", f"{concept}.coding[0].display"), _j("resource", f"{concept}.text")))


def flatten_patients(resources: DataFrame) -> DataFrame:
    """Patient demographics next to the raw resource; fields that are no JSON
    strings are null."""
    def addr(field: str) -> Column:
        return F.coalesce(string_at("resource", f"$.address[0].{field}"), string_at("resource", f"$.address.{field}"))
    return (resources.where(F.col("resource_type") == "Patient")
            .select("source_file", "line_no", string_at("resource", "$.id").alias("id"),
                    string_at("resource", "$.gender").alias("gender"),
                    string_at("resource", "$.birthDate").alias("birth_date"),
                    string_at("resource", "$.name[0].family").alias("family_name"),
                    string_at("resource", "$.name[0].given[0]").alias("given_name"),
                    addr("city").alias("city"), addr("state").alias("state"),
                    addr("postalCode").alias("postal_code"), F.col("resource").alias("raw")))


CLINICAL_TYPES = ("Encounter", "Condition", "Procedure", "MedicationRequest", "Immunization")


def flatten_clinical(resources: DataFrame) -> DataFrame:
    """Encounter, Condition, Procedure, MedicationRequest and Immunization
    rows with patient, encounter, start, stop, first code and first reason."""
    rt = F.col("resource_type")
    r = resources.where(rt.isin(*CLINICAL_TYPES))
    patient = F.when(rt == "Immunization", _j("resource", "$.patient.reference")).otherwise(
        _j("resource", "$.subject.reference"))
    start = (F.when(rt == "Encounter", _j("resource", "$.period.start"))
             .when(rt == "Condition", _j("resource", "$.onsetDateTime"))
             .when(rt == "Procedure", F.coalesce(_j("resource", "$.performedPeriod.start"),
                                                 _j("resource", "$.performedDateTime")))
             .when(rt == "MedicationRequest", _j("resource", "$.authoredOn"))
             .when(rt == "Immunization", _j("resource", "$.occurrenceDateTime")))
    stop = (F.when(rt == "Encounter", _j("resource", "$.period.end"))
            .when(rt == "Condition", _j("resource", "$.abatementDateTime"))
            .when(rt == "Procedure", _j("resource", "$.performedPeriod.end")))
    concept = {"Encounter": "$.type[0]", "Condition": "$.code", "Procedure": "$.code",
               "MedicationRequest": "$.medicationCodeableConcept", "Immunization": "$.vaccineCode"}
    parts = {k: _first_code(v) for k, v in concept.items()}

    def by_type(i: int) -> Column:
        expr = None
        for k, cols in parts.items():
            expr = F.when(rt == k, cols[i]) if expr is None else expr.when(rt == k, cols[i])
        return expr

    return r.select(
        "resource_type", _j("resource", "$.id").alias("id"), strip_reference(patient).alias("patient"),
        F.when(rt != "Encounter", strip_reference(_j("resource", "$.encounter.reference"))).alias("encounter"),
        utc_timestamp(start).alias("start"), utc_timestamp(stop).alias("stop"),
        by_type(0).alias("code"), by_type(1).alias("code_system"), by_type(2).alias("description"),
        _j("resource", "$.reasonCode[0].coding[0].code").alias("reason_code"))


def _one_decimal(number_text: Column) -> Column:
    """A JSON number printed with exactly one decimal, rounded half up."""
    return F.round(number_text.try_cast("decimal(38,12)"), 1).cast("decimal(38,1)").cast("string")


def flatten_observations(resources: DataFrame, with_system: bool = False) -> DataFrame:
    """Observation rows; a valueless panel yields its components with values.

    Quantities print with one decimal (``numeric``); coded values give the
    first coding's display and strings their text (``text``).
    """
    obs = resources.where(F.col("resource_type") == "Observation").select(
        F.col("resource"),
        F.from_json("resource", "struct<component: array<string>>")["component"].alias("_components"))

    def values(doc: Column):
        qty = _j(doc, "$.valueQuantity.value")
        has_qty = _j(doc, "$.valueQuantity").isNotNull()
        concept = _j(doc, "$.valueCodeableConcept.coding[0].display")
        has_concept = _j(doc, "$.valueCodeableConcept").isNotNull()
        string = _j(doc, "$.valueString")
        value = (F.when(has_qty, _one_decimal(qty)).when(has_concept, concept).when(string.isNotNull(), string))
        units = F.when(has_qty, _j(doc, "$.valueQuantity.unit"))
        kind = F.when(has_qty, "numeric").when(has_concept | string.isNotNull(), "text")
        has_value = has_qty | has_concept | string.isNotNull()
        return value, units, kind, has_value

    common = [_j("resource", "$.id").alias("id"),
              utc_timestamp(_j("resource", "$.effectiveDateTime")).alias("date"),
              strip_reference(_j("resource", "$.subject.reference")).alias("patient"),
              strip_reference(_j("resource", "$.encounter.reference")).alias("encounter"),
              _j("resource", "$.category[0].coding[0].code").alias("category")]
    v, u, k, has = values(F.col("resource"))
    selfs = obs.where(has).select(
        *common, F.lit(None).cast("int").alias("component_index"),
        _j("resource", "$.code.coding[0].code").alias("code"),
        _j("resource", "$.code.coding[0].system").alias("code_system"),
        _j("resource", "$.code.coding[0].display").alias("description"),
        v.alias("value"), u.alias("units"), k.alias("type"))
    comps = obs.where(~has).select(*common, F.posexplode("_components").alias("_i", "_c"))
    cv, cu, ck, chas = values(F.col("_c"))
    parts = comps.where(chas).select(
        "id", "date", "patient", "encounter", "category", F.col("_i").cast("int").alias("component_index"),
        _j("_c", "$.code.coding[0].code").alias("code"),
        _j("_c", "$.code.coding[0].system").alias("code_system"),
        _j("_c", "$.code.coding[0].display").alias("description"),
        cv.alias("value"), cu.alias("units"), ck.alias("type"))
    cols = ["id", "component_index", "date", "patient", "encounter", "category", "code"]
    cols += (["code_system"] if with_system else []) + ["description", "value", "units", "type"]
    return selfs.unionByName(parts).select(*cols)


_REACTIONS = ("struct<reaction: array<struct<severity: string, "
              "manifestation: array<struct<coding: array<struct<code: string, display: string>>>>>>>")


def flatten_allergies(resources: DataFrame) -> DataFrame:
    """Allergy rows with their two most severe reactions (severe, moderate,
    mild, then unknown; ties by manifestation code)."""
    a = resources.where(F.col("resource_type") == "AllergyIntolerance")
    reactions = F.from_json("resource", _REACTIONS)["reaction"]
    def coding(r: Column) -> Column:
        return F.get(F.get(r["manifestation"], F.lit(0))["coding"], F.lit(0))

    ranked = F.transform(reactions, lambda r: F.struct(
        F.when(F.lower(r["severity"]) == "severe", 0).when(F.lower(r["severity"]) == "moderate", 1)
        .when(F.lower(r["severity"]) == "mild", 2).otherwise(3).alias("rank"),
        coding(r)["code"].alias("code"),
        coding(r)["display"].alias("display"),
        F.upper(r["severity"]).alias("severity")))
    a = a.withColumn("_r", F.array_sort(ranked))
    out = [_j("resource", "$.id").alias("id"),
           strip_reference(_j("resource", "$.patient.reference"), "Patient").alias("patient"),
           utc_timestamp(_j("resource", "$.recordedDate")).alias("start"),
           _j("resource", "$.code.coding[0].code").alias("code"),
           _j("resource", "$.code.coding[0].display").alias("description"),
           _j("resource", "$.type").alias("type"),
           _j("resource", "$.category[0]").alias("category")]
    for i in (1, 2):
        r = F.get(F.col("_r"), i - 1)
        out += [r["code"].alias(f"reaction{i}"), r["display"].alias(f"description{i}"),
                r["severity"].alias(f"severity{i}")]
    return a.select(*out)


_IMAGING = ("struct<series: array<struct<uid: string, bodySite: struct<code: string, display: string>, "
            "modality: struct<code: string>, instance: array<struct<uid: string, "
            "sopClass: struct<code: string>>>>>>")


def flatten_imaging(resources: DataFrame) -> DataFrame:
    """One row per imaging study, series and instance."""
    s = resources.where(F.col("resource_type") == "ImagingStudy").select(
        _j("resource", "$.id").alias("id"),
        utc_timestamp(_j("resource", "$.started")).alias("date"),
        strip_reference(_j("resource", "$.subject.reference"), "Patient").alias("patient"),
        strip_reference(_j("resource", "$.encounter.reference"), "Encounter").alias("encounter"),
        F.from_json("resource", _IMAGING)["series"].alias("_series"))
    series = s.select("id", "date", "patient", "encounter",
                      F.posexplode("_series").alias("series_index", "_s"))
    inst = series.select("id", "date", "patient", "encounter", "series_index", "_s",
                         F.posexplode("_s.instance").alias("instance_index", "_i"))
    return inst.select("id", "date", "patient", "encounter",
                       F.col("series_index").cast("int"), F.col("instance_index").cast("int"),
                       F.col("_s.uid").alias("series_uid"), F.col("_s.bodySite.code").alias("bodysite_code"),
                       F.col("_s.bodySite.display").alias("bodysite_description"),
                       F.col("_s.modality.code").alias("modality_code"),
                       F.col("_i.uid").alias("instance_uid"), F.col("_i.sopClass.code").alias("sop_code"))


def select_staged_resources(lines: DataFrame, resource_type: str = "Encounter") -> DataFrame:
    """Staged lines of one resource type, reading fields at the top level or
    under a ``raw`` wrapper, with the generation time safely cast."""
    def field(path: str) -> Column:
        return F.coalesce(_j("text", f"$.{path}"), _j("text", f"$.raw.{path}"))
    objs = lines.where(F.col("kind") == "object")
    return (objs.where(field("resourceType") == resource_type)
            .select(F.col("path").alias("source_file"), "line_no", field("id").alias("id"),
                    utc_timestamp(field("meta.generated")).alias("generated_ts"),
                    F.col("text").alias("raw")))


def dedupe_resources(resources: DataFrame) -> DataFrame:
    """One version per (type, id): the latest ``meta.generated`` (unparseable
    lowest), ties broken by the greatest JSON text."""
    r = (resources.where(F.col("resource_id").isNotNull())
         .withColumn("generated_ts", utc_timestamp(_j("resource", "$.meta.generated"))))
    return r.groupBy("resource_type", "resource_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct("generated_ts", "resource"), F.struct("generated_ts", "resource")).alias("_k")
    ).select("resource_type", "resource_id", F.col("_k.generated_ts").alias("generated_ts"),
             "versions", F.col("_k.resource").alias("resource"))


# Canonical code systems: name and URI.
CODE_SYSTEMS = (
    ("SNOMED-CT", "http://snomed.info/sct"),
    ("LOINC", "http://loinc.org"),
    ("RxNorm", "http://www.nlm.nih.gov/research/umls/rxnorm"),
    ("CVX", "http://hl7.org/fhir/sid/cvx"),
    ("DICOM-DCM", "http://dicom.nema.org/medical/dicom/current/output/chtml/part16/sect_CID_29.html"),
)


def system_uri(name: Column) -> Column:
    """URI of a code system name; unknown names pass through unchanged."""
    expr = None
    for n, u in CODE_SYSTEMS:
        expr = F.when(name == n, u) if expr is None else expr.when(name == n, u)
    return expr.otherwise(name)


def system_name(uri: Column) -> Column:
    """Name of a code system URI; unknown URIs become ``Unknown``."""
    expr = None
    for n, u in CODE_SYSTEMS:
        expr = F.when(uri == u, n) if expr is None else expr.when(uri == u, n)
    return expr.otherwise("Unknown")


def normalize_codes(pairs: DataFrame) -> DataFrame:
    """Distinct (code_system, code) pairs with the system's name and URI."""
    known = F.array(*[F.lit(u) for _, u in CODE_SYSTEMS])
    p = pairs.select("code_system", "code").distinct()
    name = system_name(F.col("code_system"))
    return p.select("code_system", "code", name.alias("system_name"),
                    F.when(F.array_contains(known, F.col("code_system")), F.col("code_system"))
                    .alias("system_uri"))


def validate_ndjson(lines: DataFrame, totals: DataFrame, report: int = 5) -> DataFrame:
    """The first ``report`` bad lines per file (not UTF-8, or not exactly one
    strict JSON value) with the file's ``totals`` of bad and checked lines."""
    flagged = lines.withColumn(
        "error", F.when(~F.col("utf8_ok"), "utf8").when(F.col("kind").isNull(), "json"))
    bad = flagged.where(F.col("error").isNotNull())
    from wardline.functions.ranking import sequence_within
    firsts = sequence_within(bad.select("path", "line_no", "error", "head"), ["path"], ["line_no"],
                             name="_k").where(F.col("_k") <= report).drop("_k")
    return firsts.join(totals, "path", "inner").select(
        "path", "line_no", "error", "head", "bad_lines", "checked_lines")


def ndjson_file_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per NDJSON file: bad lines and checked (non-blank) lines, both 0 for a
    file without lines."""
    bad = ~F.col("utf8_ok") | F.col("kind").isNull()
    counted = lines.groupBy("path").agg(F.count_if(bad).alias("bad_lines"), F.count(F.lit(1)).alias("checked_lines"))
    return files.select("path").join(counted, "path", "left").fillna(0)


# Jobs over a folder of tables --------------------------------------------

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_files")


def explode_resources_job(spark: SparkSession, folder: str) -> DataFrame:
    return explode_resources(ndjson_lines(_raw(spark, folder)))


def flatten_patients_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_patients(explode_resources(ndjson_lines(_raw(spark, folder))))


def flatten_clinical_resources_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_clinical(file_resources(_raw(spark, folder)))


def flatten_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_observations(file_resources(_raw(spark, folder)))


def flatten_allergies_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_allergies(file_resources(_raw(spark, folder)))


def flatten_imaging_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_imaging(file_resources(_raw(spark, folder)))


def select_staged_resources_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_staged_resources(ndjson_lines(_raw(spark, folder)), "Encounter")


def dedupe_resources_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_resources(explode_resources(ndjson_lines(_raw(spark, folder))))


def normalize_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    res = file_resources(_raw(spark, folder))
    pairs = (flatten_clinical(res).select("code_system", "code")
             .unionByName(flatten_observations(res, with_system=True).select("code_system", "code")))
    return normalize_codes(pairs)


def validate_ndjson_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """List bad lines and publish the totals of every file as ``file_summary``."""
    files = ndjson_files(_raw(spark, folder))
    lines = file_lines(files)
    totals = publish_snapshot(ndjson_file_summary(files, lines), new_run_dir(spark, "ndjson_validation"),
                              "file_summary")
    return validate_ndjson(lines, totals)
