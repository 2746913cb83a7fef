"""Exports: FHIR R4 bundles, sharded bundle folders, rate-limited delivery,
directories, a warehouse star schema, a payer claims extract, chart
summaries and clinical fact marts.

Documents that grow with the data (a patient's bundle or chart, the group of
all patients) are published as ordered lines, never collected into one value:
read in order of ``seq``, the lines of a document are its text. References use
``Type/id`` with idempotent ``PUT`` requests, so bundles can be loaded in any
order and more than once.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years, midnight_utc, norm_lower, parse_number, typed_reference
from wardline.functions.ranking import sequence_by_group, sequence_within
from wardline.operators.claims import MONEY, ClaimsRun
from wardline.session import new_run_dir
from wardline.sources.snapshots import publish_snapshot, read_snapshot, saved_for_run
from wardline.sources.tables import read_table, read_tables

SNOMED, LOINC, RXNORM = "http://snomed.info/sct", "http://loinc.org", "http://www.nlm.nih.gov/research/umls/rxnorm"
ISO = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _iso(c: Column) -> Column:
    return F.date_format(c, ISO)


def _concept(system: str, code: Column, display: Column) -> Column:
    return F.struct(F.array(F.struct(F.lit(system).alias("system"), code.alias("code"),
                                     display.alias("display"))).alias("coding"), display.alias("text"))


def encounter_class_code(cls: Column) -> Column:
    """FHIR encounter class: IMP for inpatient, EMER for emergency, else AMB."""
    c = norm_lower(cls)
    return F.when(c == "inpatient", "IMP").when(c == "emergency", "EMER").otherwise("AMB")


def _patient(r: Column, rid: Column) -> Column:
    sex = F.upper(r["GENDER"])
    return F.struct(
        F.lit("Patient").alias("resourceType"), rid.alias("id"),
        F.array(F.struct(r["LAST"].alias("family"), F.array(r["FIRST"]).alias("given"))).alias("name"),
        F.when(sex == "M", "male").when(sex == "F", "female").otherwise("unknown").alias("gender"),
        F.date_format(r["BIRTHDATE"], "yyyy-MM-dd").alias("birthDate"),
        F.date_format(r["DEATHDATE"], "yyyy-MM-dd").alias("deceasedDateTime"),
        F.array(F.struct(r["CITY"].alias("city"), r["REGION"].alias("state"), r["ZIP"].alias("postalCode")))
        .alias("address"))


def _encounter(r: Column, rid: Column) -> Column:
    return F.struct(
        F.lit("Encounter").alias("resourceType"), rid.alias("id"),
        F.when(r["STOP"].isNull(), "in-progress").otherwise("finished").alias("status"),
        F.struct(F.lit("http://terminology.hl7.org/CodeSystem/v3-ActCode").alias("system"),
                 encounter_class_code(r["ENCOUNTERCLASS"]).alias("code")).alias("class"),
        F.array(_concept(SNOMED, r["CODE"], r["DESCRIPTION"])).alias("type"),
        typed_reference("Patient", r["PATIENT"]).alias("subject"),
        F.struct(_iso(r["START"]).alias("start"), _iso(r["STOP"]).alias("end")).alias("period"),
        F.when(r["PROVIDER"].isNotNull(), F.array(F.struct(
            typed_reference("Practitioner", r["PROVIDER"]).alias("individual")))).alias("participant"),
        typed_reference("Organization", r["ORGANIZATION"]).alias("serviceProvider"))


def _links(r: Column) -> list[Column]:
    return [typed_reference("Patient", r["PATIENT"]).alias("subject"),
            typed_reference("Encounter", r["ENCOUNTER"]).alias("encounter")]


def _condition(r: Column, rid: Column) -> Column:
    return F.struct(
        F.lit("Condition").alias("resourceType"), rid.alias("id"),
        _concept(SNOMED, r["CODE"], r["DESCRIPTION"]).alias("code"), *_links(r),
        F.date_format(r["START"], "yyyy-MM-dd").alias("onsetDateTime"),
        F.date_format(r["STOP"], "yyyy-MM-dd").alias("abatementDateTime"))


def _observation(r: Column, rid: Column) -> Column:
    num = parse_number(r["VALUE"])
    return F.struct(
        F.lit("Observation").alias("resourceType"), rid.alias("id"), F.lit("final").alias("status"),
        F.array(F.struct(F.array(F.struct(
            F.lit("http://terminology.hl7.org/CodeSystem/observation-category").alias("system"),
            F.lower(r["CATEGORY"]).alias("code"))).alias("coding"))).alias("category"),
        _concept(LOINC, r["CODE"], r["DESCRIPTION"]).alias("code"), *_links(r),
        _iso(r["DATE"]).alias("effectiveDateTime"),
        F.when((r["TYPE"] == "numeric") & num.isNotNull(),
               F.struct(num.alias("value"), r["UNITS"].alias("unit"))).alias("valueQuantity"),
        F.when(r["TYPE"] != "numeric", r["VALUE"]).alias("valueString"))


def _procedure(r: Column, rid: Column) -> Column:
    return F.struct(
        F.lit("Procedure").alias("resourceType"), rid.alias("id"), F.lit("completed").alias("status"),
        _concept(SNOMED, r["CODE"], r["DESCRIPTION"]).alias("code"), *_links(r),
        F.struct(_iso(r["START"]).alias("start"), _iso(r["STOP"]).alias("end")).alias("performedPeriod"))


def _medication(r: Column, rid: Column) -> Column:
    return F.struct(
        F.lit("MedicationRequest").alias("resourceType"), rid.alias("id"),
        F.when(r["STOP"].isNull(), "active").otherwise("stopped").alias("status"), F.lit("order").alias("intent"),
        _concept(RXNORM, r["CODE"], r["DESCRIPTION"]).alias("medicationCodeableConcept"), *_links(r),
        _iso(r["START"]).alias("authoredOn"))


# How each kind of resource is written, and from which columns of its table.
WRITERS = {
    "Patient": (_patient, "FIRST LAST GENDER BIRTHDATE DEATHDATE CITY REGION ZIP"),
    "Encounter": (_encounter, "PATIENT START STOP ENCOUNTERCLASS CODE DESCRIPTION PROVIDER ORGANIZATION"),
    "Condition": (_condition, "PATIENT ENCOUNTER CODE DESCRIPTION START STOP"),
    "Observation": (_observation, "PATIENT ENCOUNTER CATEGORY CODE DESCRIPTION DATE VALUE UNITS TYPE"),
    "Procedure": (_procedure, "PATIENT ENCOUNTER CODE DESCRIPTION START STOP"),
    "MedicationRequest": (_medication, "PATIENT ENCOUNTER CODE DESCRIPTION START STOP"),
}


def fhir_records(patients: DataFrame, encounters: DataFrame, conditions: DataFrame,
                 observations: DataFrame, procedures: DataFrame, medications: DataFrame,
                 row_id: str | None = None) -> DataFrame:
    """Relational rows on their way to FHIR: ``PATIENT``, ``resource_type``,
    ``resource_id``, ``time`` and the row itself in ``<resource_type>_row``.

    Rows are several times smaller than the JSON that ``resource_text`` makes of
    them, so they are sorted and shuffled in this form. Clinical entries are
    identified by column ``row_id``; without it they have no id yet and get that of
    ``record_id``. An id of a patient or an encounter comes once; rows of equal
    clinical entries are also equal in patient and time."""
    def rows(df: DataFrame, kind: str, rid: Column, when: Column) -> DataFrame:
        return df.select("PATIENT", F.lit(kind).alias("resource_type"), rid.alias("resource_id"), when.alias("time"),
                         F.struct(*WRITERS[kind][1].split()).alias(f"{kind}_row"))

    fact_id = F.col(row_id) if row_id else F.lit(None).cast("string")
    patients, encounters = patients.dropDuplicates(["Id"]), encounters.dropDuplicates(["Id"])
    out = rows(patients.withColumnRenamed("Id", "PATIENT"), "Patient", F.col("PATIENT"), F.lit(None).cast("timestamp"))
    for more in (rows(encounters, "Encounter", F.col("Id"), F.col("START")),
                 rows(conditions, "Condition", fact_id, midnight_utc("START")),
                 rows(observations, "Observation", fact_id, F.col("DATE")),
                 rows(procedures, "Procedure", fact_id, F.col("START")),
                 rows(medications, "MedicationRequest", fact_id, F.col("START"))):
        out = out.unionByName(more, allowMissingColumns=True)
    return out


# What identifies a clinical entry besides its patient, encounter and code.
ENTRY_KEYS = {"Condition": ("c", "START"), "Observation": ("o", "DATE", "VALUE"), "Procedure": ("p", "START"),
              "MedicationRequest": ("m", "START")}


def record_id(columns: list[str]) -> Column:
    """The id of a record. Clinical entries are identified by patient, encounter,
    code and start, so that an entry keeps its id when its end becomes known. The
    hash is larger than what it is made of, so it is made late."""
    found = F.col("resource_id")
    for kind, (mark, *keys) in ENTRY_KEYS.items():
        if f"{kind}_row" in columns:
            parts = [F.col(f"{kind}_row")[c].cast("string") for c in ("PATIENT", "ENCOUNTER", "CODE", *keys)]
            made = F.sha2(F.concat_ws("|", F.lit(mark), *parts), 256)
            found = F.when((F.col("resource_type") == kind) & F.col("resource_id").isNull(), made).otherwise(found)
    return found


def resource_text(columns: list[str], field: Callable[[str], Column] = F.col, more: dict | None = None) -> Column:
    """The JSON of a resource: written from its row, or else its ``resource``.
    ``columns`` are those at hand and ``field`` gives one of them; ``more`` has the
    writers of further kinds."""
    text = field("resource") if "resource" in columns else F.lit(None).cast("string")
    for kind, write in ({kind: write for kind, (write, _) in WRITERS.items()} | (more or {})).items():
        if f"{kind}_row" in columns:
            body = F.to_json(write(field(f"{kind}_row"), field("resource_id")))
            text = F.when((field("resource_type") == kind) & field(f"{kind}_row").isNotNull(), body).otherwise(text)
    return text


def fhir_resources(*tables: DataFrame, row_id: str | None = None) -> DataFrame:
    """Relational rows as FHIR R4 resources: ``PATIENT``, ``resource_type``,
    ``resource_id``, ``time`` and ``resource`` (compact JSON). Takes the tables
    of ``fhir_records``, in the same order."""
    rows = fhir_records(*tables, row_id=row_id)
    rows = rows.withColumn("resource_id", record_id(rows.columns))
    return rows.select("PATIENT", "resource_type", "resource_id", "time", resource_text(rows.columns).alias("resource"))


def _document_lines(numbered: DataFrame, by: str, item: Column, header: Column) -> DataFrame:
    """JSON documents as ordered lines: per value of ``by`` a header that opens
    an array, the ``item`` of every row in order of ``seq`` and the closing line."""
    ends = numbered.groupBy(by).agg(F.max("seq").alias("_last"))
    return (numbered.select(by, "seq", F.concat(F.when(F.col("seq") > 1, ",").otherwise(""), item).alias("line"))
            .unionByName(ends.select(by, F.lit(0).cast("long").alias("seq"), header.alias("line")))
            .unionByName(ends.select(by, (F.col("_last") + 1).alias("seq"), F.lit("]}").alias("line"))))


def bundle_header(bundle_type: str) -> Column:
    return F.lit(f'{{"resourceType":"Bundle","type":"{bundle_type}","entry":[')


def bundle_entry(resource_type: Column, resource_id: Column, resource: Column, request: bool) -> Column:
    url = F.concat(resource_type, F.lit("/"), resource_id)
    put = F.concat(F.lit(',"request":{"method":"PUT","url":"'), url, F.lit('"}')) if request else F.lit("")
    return F.concat(F.lit('{"fullUrl":"'), url, F.lit('","resource":'), resource, put, F.lit("}"))


ENTRY_ORDER = ["rank", "time", "resource_type", "resource_id"]


def entry_text(columns: list[str], request: bool = True, field: Callable[[str], Column] = F.col,
               more: dict | None = None) -> Column:
    """The bundle entry of a resource; takes what ``resource_text`` takes."""
    return bundle_entry(field("resource_type"), field("resource_id"), resource_text(columns, field, more), request)


def gathered_entries(columns: list[str], request: bool = True, more: dict | None = None) -> Column:
    """Aggregates numbered resources into their entries in order of ``seq``, joined by commas.

    Rows are gathered first and written then, as their JSON is far larger."""
    kept = ["seq", *[c for c in columns if c in ("resource_type", "resource_id", "resource") or c.endswith("_row")]]
    rows = F.array_sort(F.collect_list(F.struct(*kept)))
    return F.array_join(F.transform(rows, lambda e: entry_text(kept, request, lambda name: e[name], more)), ",")


def number_entries(resources: DataFrame) -> DataFrame:
    """``resources`` with their place ``seq`` in the patient's bundle and whether
    they are its ``last``: the Patient resource, then everything else in time
    order. Repeated resources give one entry; resources that have their places
    keep them."""
    if "seq" in resources.columns:
        return resources
    if "resource" in resources.columns:
        resources = resources.dropDuplicates(["resource_type", "resource_id"])
    entries = resources.withColumn("rank", F.when(F.col("resource_type") == "Patient", 0).otherwise(1))
    # Repeated records have the same patient and time, so they meet in the sort.
    return sequence_by_group(entries, ["PATIENT"], ENTRY_ORDER, unique=True,
                             late={"resource_id": record_id(entries.columns)})


def build_patient_bundles(resources: DataFrame, bundle_type: str = "transaction") -> DataFrame:
    """One bundle per patient as ordered lines (``PATIENT``, ``seq``, ``line``).
    Takes resources or records; the latter are written after they are sorted.

    The lines come in order of patient and ``seq``, whole bundles in one partition
    unless they are very long."""
    placed = number_entries(resources)
    seq, entry = F.col("seq"), entry_text(placed.columns, bundle_type == "transaction")

    def line(place: Column, text: Column) -> Column:
        return F.struct(place.cast("long").alias("seq"), text.alias("line"))
    return placed.select("PATIENT", F.inline(F.array_compact(F.array(
        F.when(seq == 1, line(F.lit(0), bundle_header(bundle_type))),
        line(seq, F.concat(F.when(seq > 1, ",").otherwise(""), entry)),
        F.when(F.col("last"), line(seq + 1, F.lit("]}")))))))


def write_bundles(lines: DataFrame, folder: str, sharded: bool = True, compression: str = "none",
                  in_order: bool = False) -> None:
    """Write bundle lines as text; with ``sharded`` in folders named by the first
    two and three characters of the patient id. The files of a folder, read in
    the order of their names, hold its bundles one after another; a long bundle
    goes on in the next file, so no task has to write a whole patient. Lines that
    are ``in_order``, as ``build_patient_bundles`` returns them, aren't shuffled."""
    shards = ["shard2", "shard3"] if sharded else []
    rows = lines.withColumns({"shard2": F.substring("PATIENT", 1, 2), "shard3": F.substring("PATIENT", 1, 3)})
    if not in_order:
        rows = rows.repartitionByRange(*shards, "PATIENT", "seq")
    rows = rows.sortWithinPartitions(*shards, "PATIENT", "seq")
    rows.select("line", *shards).write.mode("errorifexists").partitionBy(*shards).text(
        folder, compression=compression)


def upload_requests(resources: DataFrame, entries: int = 500) -> DataFrame:
    """Transaction bundles to send (``bundle_id``, ``bundle``). Servers bound the
    size of a request, so a patient's entries go in as many as it takes."""
    placed = number_entries(resources).withColumn("part", F.floor((F.col("seq") - 1) / entries))
    return placed.groupBy("PATIENT", "part").agg(F.concat(
        bundle_header("transaction"), gathered_entries(placed.columns), F.lit("]}")).alias("bundle")).select(
        F.concat_ws("-", "PATIENT", F.col("part").cast("string")).alias("bundle_id"), "bundle")


RETRY_STATUSES = (429, 500, 502, 503, 504)
DELIVERY_SCHEMA = "bundle_id string, status string, http_status int, attempts int, error string"


def deliver_bundles(bundles: DataFrame, send: Callable[[str], int] | None = None, max_qps: float = 3.0,
                    dry_run: bool = True, max_attempts: int = 4, senders: int = 4) -> DataFrame:
    """Upload bundles (``bundle_id``, ``bundle``) with ``send`` (a callable
    returning an HTTP status), at most ``max_qps`` requests per second over
    all tasks, retrying throttling and server errors with ``2^n`` second
    backoff. A few ``senders`` share the rate, as more could not go faster. A dry
    run only checks that each bundle parses. One status row per bundle; exhausted
    retries count as failed.
    """
    live = send is not None and not dry_run

    def attempt(text: str, pause: Callable[[], None]) -> tuple[int, int, str | None]:
        for n in range(1, max_attempts + 1):
            pause()
            try:
                status, error = int(send(text)), None
            except Exception as exc:  # transport failure: retried like a server error
                status, error = 503, str(exc)[:200]
            if status not in RETRY_STATUSES or n == max_attempts:
                return status, n, error
            time.sleep(2 ** n)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Senders begin one after another, then each keeps its own interval.
        due = time.monotonic() + (TaskContext.get().partitionId() % senders + 1) / max_qps

        def pause() -> None:
            nonlocal due
            time.sleep(max(due - time.monotonic(), 0))
            due = time.monotonic() + senders / max_qps

        for pdf in batches:
            out = []
            for bid, text in zip(pdf["bundle_id"], pdf["bundle"]):
                try:
                    json.loads(text)
                except (TypeError, ValueError) as exc:
                    out.append((bid, "failed", None, 0, f"invalid json: {exc}"[:200]))
                    continue
                if not live:
                    out.append((bid, "parsed", None, 0, None))
                    continue
                status, attempts, error = attempt(text, pause)
                out.append((bid, "ok" if 200 <= status < 300 else "failed", status, attempts, error))
            yield pd.DataFrame(out, columns=["bundle_id", "status", "http_status", "attempts", "error"])
    rows = bundles.select("bundle_id", "bundle")
    return (rows.repartition(senders) if live else rows).mapInPandas(run, DELIVERY_SCHEMA)


def delivery_summary(statuses: DataFrame) -> DataFrame:
    """Delivered and failed counts of a delivery run."""
    return statuses.agg(F.count_if(F.col("status").isin("ok", "parsed")).alias("delivered"),
                        F.count_if(F.col("status") == "failed").alias("failed"))


def build_directories(providers: DataFrame, encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Three documents as ordered lines (``kind``, ``seq``, ``line``): bundles of
    the organizations and of the practitioners that had encounters, with their
    counts, and one Group resource that lists all patients."""
    used = encounters.groupBy(F.col("PROVIDER").alias("provider_id")).agg(
        F.count(F.lit(1)).alias("encounters"), F.countDistinct("PATIENT").alias("patients"))
    prov = providers.join(used, "provider_id", "inner")
    orgs = prov.groupBy("organization_id", "organization_name", "kind", "region").agg(
        F.sum("encounters").alias("encounters"))
    org_doc = F.to_json(F.struct(
        F.lit("Organization").alias("resourceType"), F.col("organization_id").alias("id"),
        F.col("organization_name").alias("name"), F.col("kind").alias("type"),
        F.array(F.struct(F.col("region").alias("state"))).alias("address"),
        F.array(F.struct(F.lit("encounters").alias("url"), F.col("encounters").alias("valueInteger")))
        .alias("extension")))
    prac_doc = F.to_json(F.struct(
        F.lit("Practitioner").alias("resourceType"), F.col("provider_id").alias("id"),
        F.array(F.struct(F.col("name").alias("text"))).alias("name"),
        F.array(F.struct(F.lit("encounters").alias("url"), F.col("encounters").alias("valueInteger")))
        .alias("extension")))
    member = F.concat(F.lit('{"entity":{"reference":"Patient/'), F.col("Id"), F.lit('"}}'))
    items = (orgs.select(F.lit("organization").alias("kind"), F.col("organization_id").alias("id"),
                         bundle_entry(F.lit("Organization"), F.col("organization_id"), org_doc, False).alias("item"))
             .unionByName(prov.select(F.lit("practitioner").alias("kind"), F.col("provider_id").alias("id"),
                                      bundle_entry(F.lit("Practitioner"), F.col("provider_id"), prac_doc, False)
                                      .alias("item")))
             .unionByName(patients.where("Id is not null").select(F.lit("group").alias("kind"), F.col("Id").alias("id"),
                                                                  member.alias("item")).distinct()))
    group = F.lit('{"resourceType":"Group","id":"patients","type":"person","actual":true,"member":[')
    return _document_lines(sequence_within(items, ["kind"], ["id"]), "kind", F.col("item"),
                           F.when(F.col("kind") == "group", group).otherwise(bundle_header("collection")))


DIMENSIONS = ("dim_patient", "dim_provider", "dim_visit_type", "dim_condition", "dim_drug", "dim_lab", "dim_vital",
              "dim_procedure")


def keep_ids(rows: DataFrame, key: str, name: str, earlier: DataFrame | None) -> DataFrame:
    """Number ``rows`` in order of their unique ``key``, from 1 without gaps.

    With an ``earlier`` numbering, known keys keep their id, new ones go on
    after the highest, and rows whose key has gone stay as they were, so that
    no id is ever given twice.
    """
    if earlier is None:
        return sequence_within(rows, [], [key], name=name)
    highest = earlier.agg(F.max(name)).first()[0] or 0
    new = sequence_within(rows.join(earlier, key, "left_anti"), [], [key], name=name)
    return (rows.join(earlier.select(key, name), key).unionByName(new.withColumn(name, F.col(name) + highest))
            .unionByName(earlier.join(rows, key, "left_anti")))


def star_schema(tables: dict[str, DataFrame], earlier: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Dimensions (patient, provider, condition, drug, lab, vital,
    procedure, visit type) and facts (visit, problem, drug, lab, vital,
    procedure) keyed by the dimensions' ids. Ids of the ``earlier`` dimensions
    are kept. The description of a code's earliest use wins."""
    earlier = earlier or {}

    def dimension(table: str, df: DataFrame, time: str) -> DataFrame:
        first = df.groupBy(F.col("CODE").alias("code")).agg(
            F.min_by("DESCRIPTION", F.struct(time, "DESCRIPTION")).alias("description"))
        return keep_ids(first, "code", f"{table[4:]}_id", earlier.get(table))

    enc, cond, med = tables["encounters"], tables["conditions"], tables["medications"]
    obs, proc, pat, prov = tables["observations"], tables["procedures"], tables["patients"], tables["providers"]
    labs = obs.where(F.lower("CATEGORY") == "laboratory")
    vitals = obs.where(F.lower("CATEGORY") == "vital-signs")
    dims = {
        "dim_patient": keep_ids(pat.dropDuplicates(["Id"]).select(
            "Id", "BIRTHDATE", "GENDER", "RACE", "CITY", "REGION"), "Id", "patient_id", earlier.get("dim_patient")),
        "dim_provider": keep_ids(prov.select("provider_id", "name", "organization_name", "kind"),
                                 "provider_id", "provider_key", earlier.get("dim_provider")),
        **{table: dimension(table, df, time) for table, df, time in (
            ("dim_visit_type", enc, "START"), ("dim_condition", cond, "START"), ("dim_drug", med, "START"),
            ("dim_lab", labs, "DATE"), ("dim_vital", vitals, "DATE"), ("dim_procedure", proc, "START"))},
    }

    people = dims["dim_patient"].select(F.col("Id").alias("PATIENT"), "patient_id")

    def fact(df, dim, cols):
        d = dims[dim].select(F.col("code").alias("CODE"), F.col(f"{dim[4:]}_id"))
        return df.join(d, "CODE", "left").join(people, "PATIENT", "left").select("patient_id", *cols, f"{dim[4:]}_id")
    facts = {
        "fact_visit": enc.join(dims["dim_provider"].select(F.col("provider_id").alias("PROVIDER"),
                                                           "provider_key"), "PROVIDER", "left")
        .join(dims["dim_visit_type"].select(F.col("code").alias("CODE"), "visit_type_id"), "CODE", "left")
        .join(people, "PATIENT", "left").select(F.col("Id").alias("visit_id"), "patient_id", "provider_key",
                "visit_type_id", "START", "STOP", norm_lower("ENCOUNTERCLASS").alias("class"),
                "BASE_ENCOUNTER_COST"),
        "fact_problem": fact(cond, "dim_condition", [F.col("ENCOUNTER").alias("visit_id"), "START", "STOP"]),
        "fact_drug": fact(med, "dim_drug", [F.col("ENCOUNTER").alias("visit_id"), "START", "STOP", "BASE_COST"]),
        "fact_lab": fact(labs, "dim_lab", [F.col("ENCOUNTER").alias("visit_id"), "DATE",
                                           parse_number("VALUE").alias("value"), "UNITS"]),
        "fact_vital": fact(vitals, "dim_vital", [F.col("ENCOUNTER").alias("visit_id"), "DATE",
                                                 parse_number("VALUE").alias("value"), "UNITS"]),
        "fact_procedure": fact(proc, "dim_procedure", [F.col("ENCOUNTER").alias("visit_id"), "START",
                                                       "BASE_COST"]),
    }
    return {**dims, **facts}


def payer_claims_extract(run: ClaimsRun, encounters: DataFrame, patients: DataFrame,
                         providers: DataFrame) -> dict[str, DataFrame]:
    """Consumer claims data files: members, coverages, claim lines (claim
    totals repeated on each line), hospitals and practitioners."""
    lines = run.lines.join(run.adjudicated.select("claim_id", "line_no", "covered", "copay", "deductible",
                                                  "payer_paid", "secondary_paid", "pocket"),
                           ["claim_id", "line_no"])
    kinds = lines.groupBy("claim_id").agg(F.count_if(F.col("kind") == "medication").alias("_drugs"),
                                          F.count_if(F.col("kind") == "procedure").alias("_procs"),
                                          F.sum("cost").alias("claim_total"),
                                          F.sum(F.col("payer_paid") + F.col("secondary_paid")).alias("claim_covered"))
    enc = encounters.select(F.col("Id").alias("claim_id"), norm_lower("ENCOUNTERCLASS").alias("_class"),
                            F.col("PROVIDER").alias("provider_id"), "ORGANIZATION")
    claim_type = (F.when((F.col("_drugs") > 0) & (F.col("_procs") == 0), "pharmacy")
                  .when(F.col("_class") == "inpatient", "inpatient-facility").otherwise("outpatient-facility"))
    bill_type = F.when(F.col("_class").isin("emergency", "ambulatory"), "852").otherwise("112")
    owed = F.greatest(F.col("claim_total") - F.col("claim_covered"), F.lit(0))
    claim_lines = (lines.join(kinds, "claim_id").join(enc, "claim_id", "left")
                   .join(run.coverage.select(F.col("Id").alias("claim_id"), "payer"), "claim_id", "left")
                   .select("claim_id", "line_no", "PATIENT", "payer", "provider_id", "ORGANIZATION", "kind",
                           "code", "time", "cost", "copay", "deductible", "payer_paid", "secondary_paid", "pocket",
                           claim_type.alias("claim_type"), bill_type.alias("bill_type"),
                           F.col("claim_total").cast(MONEY).alias("claim_total"),
                           F.col("claim_covered").cast(MONEY).alias("claim_covered"),
                           owed.cast(MONEY).alias("claim_patient_owes"),
                           F.greatest(F.col("claim_covered") - F.col("claim_total"), F.lit(0)).cast(MONEY)
                           .alias("claim_reimbursement")))
    members = patients.select(F.col("Id").alias("member_id"), "BIRTHDATE", "DEATHDATE", "GENDER", "RACE",
                              "CITY", "REGION", "ZIP")
    coverages = run.periods.select("enrol_id", F.col("PATIENT").alias("patient_id"),
                                   F.col("member_id").alias("subscriber_id"), "PAYER", "SECONDARY_PAYER",
                                   "START", "STOP", "ownership")
    hospitals = providers.select("organization_id", "organization_name", "kind", "region").distinct()
    practitioners = providers.select("provider_id", "name", "speciality", "organization_id")
    return {"members": members, "coverages": coverages, "claim_lines": claim_lines, "hospitals": hospitals,
            "practitioners": practitioners}


def chart_summaries(encounters: DataFrame, conditions: DataFrame, medications: DataFrame,
                    observations: DataFrame, procedures: DataFrame, patients: DataFrame) -> DataFrame:
    """A sectioned text chart per patient as ordered lines: ``PATIENT``, ``seq``,
    ``section``, ``encounter`` (null where an entry belongs to none) and ``line``.
    A line about the person comes first, then visits, medications, conditions,
    observations and procedures, newest first."""
    day, minute = "yyyy-MM-dd", "yyyy-MM-dd HH:mm"

    def section(df: DataFrame, rank: int, name: str, encounter: str, when: str, pattern: str, *texts: str) -> DataFrame:
        words = [F.date_format(when, pattern), *texts]
        return df.select("PATIENT", F.lit(rank).alias("_rank"), F.lit(name).alias("section"),
                         F.col(encounter).alias("encounter"), F.col(when).cast("timestamp").alias("_time"),
                         F.concat(F.lit("  "), F.concat_ws(" ", *words)).alias("line"))
    entries = (section(encounters, 1, "VISITS", "Id", "START", minute, "ENCOUNTERCLASS", "DESCRIPTION")
               .unionByName(section(medications, 2, "MEDICATIONS", "ENCOUNTER", "START", day, "DESCRIPTION"))
               .unionByName(section(conditions, 3, "CONDITIONS", "ENCOUNTER", "START", day, "DESCRIPTION"))
               .unionByName(section(observations, 4, "OBSERVATIONS", "ENCOUNTER", "DATE", minute, "DESCRIPTION",
                                    "VALUE", "UNITS"))
               .unionByName(section(procedures, 5, "PROCEDURES", "ENCOUNTER", "START", day, "DESCRIPTION")))
    no_text, no_time = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    headings = entries.select("PATIENT", "_rank", "section").distinct().select(
        "*", no_text.alias("encounter"), no_time.alias("_time"), F.concat("section", F.lit(":")).alias("line"))
    people = patients.select(
        F.col("Id").alias("PATIENT"), F.lit(0).alias("_rank"), F.lit("PATIENT").alias("section"),
        no_text.alias("encounter"), no_time.alias("_time"),
        F.concat_ws(" ", "FIRST", "LAST", "GENDER", F.date_format("BIRTHDATE", day)).alias("line"))
    rows = (people.unionByName(headings).withColumn("_entry", F.lit(0))
            .unionByName(entries.withColumn("_entry", F.lit(1))))
    return sequence_within(rows, ["PATIENT"], ["_rank", "_entry", F.desc("_time"), "line"]).select(
        "PATIENT", "seq", "section", "encounter", "line")


VITAL_COLUMNS = {"8480-6": "systolic", "8462-4": "diastolic", "8867-4": "heart_rate", "9279-1": "resp_rate",
                 "8310-5": "temperature", "8302-2": "height", "29463-7": "weight", "39156-5": "bmi",
                 "59408-5": "spo2"}


def clinical_facts(observations: DataFrame, encounters: DataFrame, medications: DataFrame,
                   procedures: DataFrame) -> dict[str, DataFrame]:
    """Analytic marts: vitals pivoted per encounter (mean per code), lab
    panels per encounter, orders and administrations per encounter,
    emergency visits followed by a primary care visit within 30 days, and
    code counts rolled up by category."""
    nums = observations.withColumn("v", parse_number("VALUE")).where(F.col("v").isNotNull())
    vitals = (nums.where(F.col("CODE").isin(*VITAL_COLUMNS)).groupBy("PATIENT", "ENCOUNTER")
              .pivot("CODE", list(VITAL_COLUMNS)).agg(F.avg("v")))
    for code, name in VITAL_COLUMNS.items():
        vitals = vitals.withColumnRenamed(code, name)
    labs = (nums.where(F.lower("CATEGORY") == "laboratory").groupBy("PATIENT", "ENCOUNTER", "CODE")
            .agg(F.avg("v").alias("v"))
            .groupBy("PATIENT", "ENCOUNTER").agg(F.map_from_entries(F.collect_list(F.struct("CODE", "v")))
                                                 .alias("panel")))
    orders = procedures.groupBy("ENCOUNTER").agg(F.count(F.lit(1)).alias("procedures"))
    admin = medications.groupBy("ENCOUNTER").agg(F.count(F.lit(1)).alias("medications"))
    from wardline.functions.temporal import count_in_window
    from wardline.operators.selections import ed_encounters, primary_care_encounters
    ed = ed_encounters(encounters).select("Id", "PATIENT", F.coalesce("STOP", "START").alias("_end"))
    primary = primary_care_encounters(encounters).select("PATIENT", "START")
    referrals = count_in_window(ed, primary, ["PATIENT"], "_end", "START", "primary_visits_30d",
                                ahead_seconds=30 * 86400).withColumn(
        "referred", F.col("primary_visits_30d") > 0)
    rollup = (observations.rollup(F.lower("CATEGORY").alias("category"), "CODE")
              .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("PATIENT").alias("patients")))
    return {"vitals": vitals, "lab_panels": labs, "orders": orders, "administrations": admin,
            "ed_referrals": referrals, "concept_rollup": rollup}


# Jobs over a folder of tables --------------------------------------------

def _records(spark, folder):
    return fhir_records(*read_tables(spark, folder, "patients", "encounters", "conditions", "observations",
                                     "procedures", "medications"))


def build_patient_bundles_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_patient_bundles(_records(spark, folder))


def write_bundles_sharded_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all patient bundles; returns the bundles and lines of each folder."""
    out = new_run_dir(spark, "bundles")
    write_bundles(build_patient_bundles(_records(spark, folder)), out, sharded=True, compression="gzip",
                  in_order=True)
    written = spark.read.schema("value string, shard2 string, shard3 string").text(out)
    return written.groupBy("shard2", "shard3").agg(
        F.count_if(F.col("value") == "]}").alias("bundles"), F.count(F.lit(1)).alias("lines"))


def deliver_bundles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run delivery of the patient bundle files found in the raw files."""
    from wardline.operators.fhir import bundle_files
    files = bundle_files(read_table(spark, folder, "raw_files"))
    bundles = files.select(F.col("path").alias("bundle_id"), F.col("content").cast("string").alias("bundle"))
    return deliver_bundles(bundles, dry_run=True)


def build_directories_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_directories(*read_tables(spark, folder, "providers", "encounters", "patients"))


def _publish_all(spark: SparkSession, tables: dict[str, DataFrame], job: str) -> DataFrame:
    """Write every table under a run folder; one row each: ``table``, ``path``, ``rows``."""
    root = new_run_dir(spark, job)
    out = None
    for name, df in tables.items():
        written = publish_snapshot(df, root, name)
        row = written.select(F.lit(name).alias("table"), F.lit(f"{root}/{name}").alias("path"),
                             F.count(F.lit(1)).alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out


def star_schema_job(spark: SparkSession, folder: str, earlier_root: str | None = None) -> DataFrame:
    """Write the schema; rows keep the ids of the run whose tables lie in ``earlier_root``."""
    names = ["encounters", "conditions", "medications", "observations", "procedures", "patients", "providers"]
    earlier = {d: read_snapshot(spark, earlier_root, d) for d in DIMENSIONS} if earlier_root else None
    return _publish_all(spark, star_schema(dict(zip(names, read_tables(spark, folder, *names))), earlier), "star_schema")


def payer_claims_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five files of the payer extract."""
    run = ClaimsRun.from_folder(spark, folder)
    files = payer_claims_extract(run, *read_tables(spark, folder, "encounters", "patients", "providers"))
    return _publish_all(spark, files, "payer_extract")


def chart_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    return chart_summaries(*read_tables(spark, folder, "encounters", "conditions", "medications",
                                        "observations", "procedures", "patients"))


def clinical_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six marts."""
    return _publish_all(spark, clinical_facts(*read_tables(
        spark, folder, "observations", "encounters", "medications", "procedures")), "clinical_facts")


def export_and_upload(spark: SparkSession, folder: str, out_dir: str, send=None, dry_run: bool = True) -> DataFrame:
    """Whole export: trim history, drop visits after death, settle claims,
    summarise providers and payers, write CSV tables and sharded bundles,
    then deliver the bundles. Returns one delivery status per bundle."""
    from wardline.operators.billing import trim_history
    from wardline.operators.marts import provider_utilization
    from wardline.operators.selections import drop_after_death
    from wardline.plans.warehouse import write_csv_tables
    names = ["encounters", "conditions", "medications", "procedures", "observations"]
    t = dict(zip(names, read_tables(spark, folder, *names)))
    patients, payers, providers, enrolments = read_tables(spark, folder, "patients", "payers", "providers",
                                                          "enrolments")
    t = trim_history(t)
    t["encounters"] = drop_after_death(t["encounters"], patients)
    # Everything below is made of the trimmed tables and the settled lines, so both are written once.
    t = {name: saved_for_run(df, "trimmed") for name, df in t.items()}
    run = ClaimsRun(t["encounters"], t["procedures"], t["medications"], t["conditions"], enrolments, payers, patients)
    run.save()
    summaries = {"claims": run.settled_lines(), "payers": run.payer_totals(),
                 "providers": provider_utilization(t["encounters"], t["procedures"], t["observations"],
                                                   t["medications"], providers),
                 "patients": patients, **t}
    write_csv_tables(summaries, f"{out_dir}/csv", mode="overwrite")
    entries = number_entries(fhir_records(patients, t["encounters"], t["conditions"], t["observations"],
                                          t["procedures"], t["medications"]))
    write_bundles(build_patient_bundles(entries), f"{out_dir}/fhir", sharded=True, compression="gzip", in_order=True)
    return deliver_bundles(upload_requests(entries), send=send, dry_run=dry_run)


def export_and_upload_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_and_upload(spark, folder, new_run_dir(spark, "export"))
