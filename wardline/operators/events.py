"""The FHIR change-event bridge as DataFrame operators.

Pushed notifications are decoded, resolved to the resource they announce
(looking named resources up in the store's version table), routed to a
business topic and wrapped as event envelopes. The same functions serve the
batch jobs here and the streaming job in :mod:`wardline.streaming.bridge`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import hours_between, strip_reference, utc_timestamp
from wardline.functions.json import json_kind
from wardline.functions.ranking import sequence_within
from wardline.sources.tables import read_table

SOURCE_SYSTEM = "gcp.fhir.changes"
LOGIC_ID = "bridge.router.v4"
DEAD_LETTER_TOPIC = "dlq.fhir"
DEAD_LETTER_AFTER = 5

# Business topics, configurable per deployment.
DEFAULT_TOPICS = {
    "results_final": "results.final.v1",
    "results_prelim": "results.prelim",
    "rpm": "rpm.observation.created",
    "ed_triage": "ed.triage",
    "adt_admit": "adt.admit",
    "adt_transfer": "adt.transfer",
    "adt_discharge": "adt.discharge",
    "scheduling": "scheduling.created",
    "orders": "orders.created",
    "meds_ordered": "meds.ordered",
    "meds_administered": "meds.administered",
    "procedures": "procedures.performed",
    "notes": "notes.created",
}
# Vital-sign LOINC codes: SpO2, heart rate, respiratory rate, temperature,
# systolic and diastolic pressure, height, weight, BMI.
VITAL_CODES = ("59408-5", "8867-4", "9279-1", "8310-5", "8480-6", "8462-4", "8302-2",
               "29463-7", "39156-5")
LOINC = "http://loinc.org"
CATEGORY_SYSTEMS = ("http://terminology.hl7.org/codesystem/observation-category",
                    "http://hl7.org/fhir/observation-category")
ENVELOPE_KEYS = ("event_id", "topic", "resource_type", "resource", "provenance")
APPOINTMENT_STATUSES = ("booked", "proposed", "pending", "arrived", "checked-in", "accepted")
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def run_time() -> str:
    """The current UTC time at second precision, as envelopes print it."""
    return datetime.now(timezone.utc).replace(microsecond=0).isoformat()


def _j(text, path: str) -> Column:
    return F.get_json_object(F.col(text) if isinstance(text, str) else text, path)


def _compact(text: Column, kind: Column) -> Column:
    return F.when(kind.isin("object", "array"), F.get_json_object(text, "$")).otherwise(
        F.to_json(F.try_parse_json(text)))


def _has_key(text: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(text), key), F.lit(False))


def decode_notifications(push: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unwrap each push body into payload, action and attributes.

    Errors: ``invalid json`` (body), ``missing data`` (no data key),
    ``decode failed`` (data not base64 of UTF-8 text, or an empty payload).
    A payload that is not JSON is a bare resource name ``{"name": text}``.
    Columns named in ``keep`` are carried through unchanged.
    """
    msg = F.get_json_object("body", "$.message")
    # Of valid bodies, those that begin like an object are objects.
    wrapped = F.col("body").rlike(r"^[ \t\r\n]*\{") & F.from_json(
        F.col("body"), "struct<message: map<string,string>>")["message"].isNotNull()
    parsed = F.from_json(F.col("body"), "struct<message: struct<attributes: map<string,string>, data: string>>")
    data = parsed["message"]["data"]
    decoded = F.when(data.rlike(_BASE64), F.unbase64(data))
    data_ok = decoded.isNotNull() & F.is_valid_utf8(decoded)
    data_text = F.when(data_ok, decoded.cast("string"))
    text = F.when(wrapped, data_text).otherwise(F.col("body"))
    # Both texts are judged in one step, so that a task needs one Python process for them.
    x = push.select(
        "push_id", "delivery_attempt", "body", *[F.col(k).alias(f"_keep_{k}") for k in keep],
        json_kind(F.col("body")).alias("_body_kind"), wrapped.alias("_wrapped"),
        _has_key(msg, "data").alias("_has_data"),
        F.coalesce(parsed["message"]["attributes"], F.create_map().cast("map<string,string>"))
        .alias("_attrs"), data_text.alias("_data_text"), text.alias("_text"), json_kind(text).alias("_kind"))
    x = x.withColumn("_wrapped", F.col("_wrapped") & F.col("_body_kind").isNotNull())
    reason = (F.when(F.col("_body_kind").isNull(), "invalid json")
              .when(F.col("_wrapped") & ~F.col("_has_data"), "missing data")
              .when(F.col("_wrapped") & F.col("_data_text").isNull(), "decode failed")
              .when(F.col("_kind").isNull() & (F.trim(F.coalesce("_text", F.lit(""))) == ""),
                    "decode failed"))
    payload_kind = F.when(reason.isNull(), F.when(F.col("_kind") == "object", "object")
                          .when(F.col("_kind").isNull(), "name").otherwise("other"))
    payload = (F.when(payload_kind == "object", F.get_json_object("_text", "$"))
               .when(payload_kind == "name", F.to_json(F.struct(F.col("_text").alias("name"))))
               .when(payload_kind == "other", _compact(F.col("_text"), F.col("_kind"))))
    attrs = F.when(F.col("_wrapped"), F.col("_attrs")).otherwise(F.create_map().cast("map<string,string>"))
    kept = [F.col(f"_keep_{k}").alias(k) for k in keep]
    x = x.select("push_id", "delivery_attempt", reason.alias("reason"), attrs.alias("attributes"),
                 payload.alias("payload"), payload_kind.alias("payload_kind"), *kept)
    action = F.coalesce(F.nullif(F.col("attributes")["action"], F.lit("")),
                        F.when(F.col("payload_kind") == "object",
                               F.nullif(_j("payload", "$.action"), F.lit(""))))
    return x.select("push_id", "delivery_attempt",
                    F.when(F.col("reason").isNull(), "decoded").otherwise("error").alias("status"),
                    "reason", action.alias("action"),
                    "attributes", "payload", "payload_kind", *keep)


def latest_versions(store: DataFrame) -> DataFrame:
    """The highest version of every stored resource name (``name``,
    ``_stored``); the resolving functions accept this table in place of the
    store, so a long-running job can reduce the store once."""
    return store.groupBy("name").agg(F.max_by("resource", "version_id").alias("_stored"))


def resolve_notification_resources(decoded: DataFrame, store: DataFrame, keep_errors: bool = False,
                                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The resource each decoded notification announces.

    Outcomes: ``skipped`` for echoed envelopes, ``error`` (``not an object``,
    ``fetch failed``), ``ignored`` (``no resourceType``) or ``resolved``.
    With ``keep_errors`` undecodable rows stay as ``error`` with their decode
    reason, so one pass serves every delivery.
    """
    d = decoded if keep_errors else decoded.where(F.col("status") == "decoded")
    p = F.col("payload")
    is_obj = F.col("payload_kind").isin("object", "name")
    echo = is_obj
    for k in ENVELOPE_KEYS:
        echo = echo & _has_key(p, k)
    name = F.from_json(p, "struct<name: string>")["name"]
    name_is_string = _has_key(p, "name") & (F.schema_of_variant(F.try_variant_get(F.try_parse_json(p), "$.name", "variant"))
                                            == "STRING")
    pointer = is_obj & ~echo & name_is_string & ~_has_key(p, "resourceType")
    inline_text = _j(p, "$.resource")
    has_resource = _has_key(p, "resource")
    resource_kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(p), "$.resource", "variant"))
    inline = (F.when(resource_kind.startswith("OBJECT"), inline_text)
              .when(resource_kind == "STRING",
                    F.when(json_kind(inline_text) == "object", inline_text)))
    x = d.withColumn("_pointer", pointer).withColumn("_echo", echo).withColumn("_name", name)
    x = x.withColumn("_given", F.when(has_resource, inline).otherwise(p))
    stored = (store if "_stored" in store.columns else latest_versions(store)).withColumnRenamed("name", "_name")
    x = x.join(stored, "_name", "left")
    resource = F.when(F.col("_pointer"), F.col("_stored")).otherwise(F.col("_given"))
    rtype = _j(resource, "$.resourceType")
    outcome_reason = (
        F.when(F.col("status") == "error", F.struct(F.lit("error").alias("o"), F.col("reason").alias("r")))
        .when(~is_obj, F.struct(F.lit("error").alias("o"), F.lit("not an object").alias("r")))
        .when(F.col("_echo"), F.struct(F.lit("skipped").alias("o"), F.lit(None).cast("string").alias("r")))
        .when(F.col("_pointer") & F.col("_stored").isNull(),
              F.struct(F.lit("error").alias("o"), F.lit("fetch failed").alias("r")))
        .when(rtype.isNull() | (rtype == ""),
              F.struct(F.lit("ignored").alias("o"), F.lit("no resourceType").alias("r")))
        .otherwise(F.struct(F.lit("resolved").alias("o"), F.lit(None).cast("string").alias("r"))))
    x = x.withColumn("_or", outcome_reason)
    ok = F.col("_or.o") == "resolved"
    return x.select("push_id", "delivery_attempt", F.col("_or.o").alias("outcome"),
                    F.col("_or.r").alias("reason"), "action",
                    F.when(ok, rtype).alias("resource_type"),
                    F.when(ok, _j(resource, "$.id")).alias("resource_id"),
                    F.when(ok, resource).alias("resource"), *keep)


_ROUTE_SCHEMA = ("struct<resourceType: string, status: string, class: struct<code: string>, "
                 "category: array<struct<coding: array<struct<system: string, code: string>>>>, "
                 "code: struct<coding: array<struct<system: string, code: string>>>>")


def topic_for(resource: Column, action: Column, topics: dict[str, str] | None = None) -> Column:
    """The business topic of a resource version, or null (first match wins)."""
    t = {**DEFAULT_TOPICS, **(topics or {})}
    r = F.from_json(resource, _ROUTE_SCHEMA)
    rt = r["resourceType"]
    status = F.lower(F.coalesce(r["status"], F.lit("")))
    cls = F.upper(F.coalesce(r["class"]["code"], F.lit("")))
    cats = F.transform(
        F.filter(F.flatten(F.transform(F.coalesce(r["category"], F.array()), lambda c: F.coalesce(
            c["coding"], F.array().cast("array<struct<system: string, code: string>>")))),
            lambda cd: F.lower(F.coalesce(cd["system"], F.lit(""))).isin(*CATEGORY_SYSTEMS)),
        lambda cd: F.lower(F.coalesce(cd["code"], F.lit(""))))
    codings = F.coalesce(r["code"]["coding"], F.array().cast("array<struct<system: string, code: string>>"))
    is_loinc = F.exists(codings, lambda cd: F.lower(F.coalesce(cd["system"], F.lit(""))) == LOINC)
    known_vital = F.exists(codings, lambda cd: F.coalesce(
        (cd["system"] == LOINC) & cd["code"].isin(*VITAL_CODES), F.lit(False)))
    is_lab = F.array_contains(cats, "laboratory")
    is_vital = F.array_contains(cats, "vital-signs")
    obs = (F.when(is_lab | (is_loinc & ~known_vital),
                  F.when(status == "final", t["results_final"]).otherwise(t["results_prelim"]))
           .when(is_vital | known_vital, t["rpm"]))
    enc = (F.when(cls == "EMER", F.when(status == "arrived", t["ed_triage"]))
           .when((cls == "IMP") & status.isin("in-progress", "arrived"),
                 F.when(action == "UpdateResource", t["adt_transfer"]).otherwise(t["adt_admit"]))
           .when((cls == "IMP") & status.isin("finished", "completed"), t["adt_discharge"]))
    appt = F.when(F.coalesce(action.isin("CreateResource", "UpdateResource"), F.lit(False))
                  | status.isin(*APPOINTMENT_STATUSES), t["scheduling"])
    return (F.when(rt == "Observation", obs)
            .when(rt == "ServiceRequest", t["orders"])
            .when(rt == "MedicationRequest", t["meds_ordered"])
            .when(rt == "MedicationAdministration", t["meds_administered"])
            .when(rt == "Procedure", t["procedures"])
            .when(rt == "DocumentReference", t["notes"])
            .when(rt == "Appointment", appt)
            .when(rt == "Encounter", enc))


def store_actions(store: DataFrame) -> DataFrame:
    """Store versions with the action that produced them."""
    return store.withColumn("action", F.when(F.col("version_id") == 1, "CreateResource")
                            .otherwise("UpdateResource"))


def route_events(store: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """The topic of every stored resource version (null when unrouted)."""
    s = store_actions(store)
    return s.select("name", "version_id", "resource_type",
                    topic_for(F.col("resource"), F.col("action"), topics).alias("topic"))


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _now_col(now: str | Column) -> Column:
    return F.lit(now) if isinstance(now, str) else now


# Fields an envelope reads from its resource, parsed in one pass.
_ENVELOPE_SCHEMA = (
    "struct<resourceType: string, id: string, effectiveDateTime: string, issued: string, "
    "authoredOn: string, effectivePeriod: struct<start: string>, performedDateTime: string, "
    "performedPeriod: struct<start: string>, date: string, start: string, period: struct<start: string>, "
    "meta: struct<lastUpdated: string>, subject: struct<reference: string>, "
    "participant: array<struct<actor: struct<reference: string>>>>")


def _fields(resource: Column) -> Column:
    return F.from_json(resource, _ENVELOPE_SCHEMA)


def occurred_at(resource: Column, now: str | Column) -> Column:
    """The clinical time of a resource as text: its type's time fields, then
    ``meta.lastUpdated``, then ``now``; empty strings are skipped."""
    r = _fields(resource)
    return _occurred(r, now)


def _occurred(r: Column, now: str | Column) -> Column:
    rt = r["resourceType"]

    def f(*path: str) -> Column:
        c = r
        for p in path:
            c = c[p]
        return _nonempty(c)
    by_type = (F.when(rt == "Observation", F.coalesce(f("effectiveDateTime"), f("issued")))
               .when(rt.isin("ServiceRequest", "MedicationRequest"), f("authoredOn"))
               .when(rt == "MedicationAdministration",
                     F.coalesce(f("effectiveDateTime"), f("effectivePeriod", "start")))
               .when(rt == "Procedure", F.coalesce(f("performedDateTime"), f("performedPeriod", "start")))
               .when(rt == "DocumentReference", f("date"))
               .when(rt == "Appointment", f("start"))
               .when(rt == "Encounter", f("period", "start")))
    return F.coalesce(by_type, f("meta", "lastUpdated"), _now_col(now))


def patient_ref(resource: Column) -> Column:
    """``subject.reference``, or an appointment's first patient participant."""
    return _patient_ref(_fields(resource))


def _patient_ref(r: Column) -> Column:
    first = F.get(F.filter(F.transform(r["participant"], lambda p: p["actor"]["reference"]),
                           lambda ref: ref.contains("Patient/")), 0)
    return F.coalesce(r["subject"]["reference"], F.when(r["resourceType"] == "Appointment", first))


def envelope_columns(resource: Column, topic: Column, now: str | Column) -> list[Column]:
    """Envelope fields of a routed resource (the resource is parsed once)."""
    r = _fields(resource)
    occ = _occurred(r, now)
    rtype = F.coalesce(r["resourceType"], F.lit("Unknown"))
    rid = F.coalesce(r["id"], F.lit("no-id"))
    return [F.sha2(F.concat_ws(":", rtype, rid, occ), 256).alias("event_id"), topic.alias("topic"),
            occ.alias("occurred_at"), utc_timestamp(occ).alias("occurred_ts"),
            _patient_ref(r).alias("patient_ref"), rtype.alias("resource_type"),
            rid.alias("resource_id"), resource.alias("resource"),
            F.lit(SOURCE_SYSTEM).alias("source_system"), F.lit(LOGIC_ID).alias("logic_id")]


def build_envelopes(store: DataFrame, now: str | None = None,
                    topics: dict[str, str] | None = None) -> DataFrame:
    """One envelope per routed store version."""
    now = now or run_time()
    s = store_actions(store).withColumn("_topic", topic_for(F.col("resource"), F.col("action"), topics))
    return (s.where(F.col("_topic").isNotNull())
            .select("name", "version_id", *envelope_columns(F.col("resource"), F.col("_topic"), now),
                    F.lit(now).cast("timestamp").alias("published_at")))


def routed_deliveries(push: DataFrame, store: DataFrame, now: str | None = None,
                      topics: dict[str, str] | None = None) -> DataFrame:
    """Every push delivery decoded, resolved and routed with its outcome:
    ``push_id``, ``delivery_attempt``, ``received_at``, ``disposition``,
    ``reason``, ``topic`` and, for ``ok`` rows, the envelope fields.

    A resource with no time field of its own takes ``now``, or by default the
    notification's publish time (else its receipt time), which every
    redelivery of a message shares, so replays reproduce the event id.
    """
    decoded = decode_notifications(push, keep=("received_at", "body"))
    res = resolve_notification_resources(decoded, store, keep_errors=True, keep=("received_at", "body"))
    topic = topic_for(F.col("resource"), F.col("action"), topics)
    res = res.withColumn("topic", F.when(F.col("outcome") == "resolved", topic))
    disposition = (F.when(F.col("outcome") == "resolved",
                          F.when(F.col("topic").isNull(), "ignored").otherwise("ok"))
                   .otherwise(F.col("outcome")))
    reason = F.when((F.col("outcome") == "resolved") & F.col("topic").isNull(), "no mapping").otherwise(
        F.col("reason"))
    out = res.select("push_id", "delivery_attempt", "received_at", F.col("body").alias("_body"),
                     disposition.alias("disposition"), reason.alias("reason"), "topic", "resource")
    fallback = F.lit(now) if now else F.coalesce(
        F.nullif(F.get_json_object("_body", "$.message.publishTime"), F.lit("")),
        F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss'+00:00'"))
    env = envelope_columns(F.col("resource"), F.col("topic"), fallback)
    return out.select("push_id", "delivery_attempt", "received_at", "disposition", "reason", *env)


def notification_dispositions(deliveries: DataFrame) -> DataFrame:
    """One row per push id, judged by its first delivery, with the number of
    deliveries and whether it goes to the dead-letter topic."""
    first = deliveries.groupBy("push_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received_at"),
        F.min_by(F.struct("disposition", "reason", "topic"),
                 F.struct("delivery_attempt", "received_at")).alias("_f"))
    return first.select(
        "push_id", "deliveries", "first_received_at", F.col("_f.disposition").alias("disposition"),
        F.when(F.col("_f.disposition").isin("error", "ignored"), F.col("_f.reason")).alias("reason"),
        F.when(F.col("_f.disposition") == "ok", F.col("_f.topic")).alias("topic"),
        ((F.col("_f.disposition") == "error") & (F.col("deliveries") >= DEAD_LETTER_AFTER)).alias("dead_letter"))


def delivered_envelopes(deliveries: DataFrame) -> DataFrame:
    """Envelopes of ``ok`` deliveries, published at their receipt time."""
    return (deliveries.where(F.col("disposition") == "ok")
            .select("push_id", "event_id", "topic", "occurred_at", "occurred_ts", "patient_ref",
                    "resource_type", "resource_id", "resource",
                    F.col("received_at").alias("published_at")))


def dedupe_envelopes(envelopes: DataFrame) -> DataFrame:
    """One envelope per (event, topic, resource content): the first published."""
    keyed = envelopes.withColumn("resource_sha", F.sha2(F.col("resource"), 256))
    return keyed.groupBy("event_id", "topic", "resource_sha").agg(
        F.min_by(F.struct("published_at", "occurred_at", "patient_ref", "resource_type", "resource_id",
                          "resource", "push_id"),
                 F.struct("published_at", "push_id")).alias("_k"),
        F.count(F.lit(1)).alias("copies"))


def bridge_batch(push: DataFrame, store: DataFrame, now: str | None = None) -> DataFrame:
    """The bridge's final envelopes over a batch of pushes: one row per
    distinct (event_id, topic, resource content)."""
    d = dedupe_envelopes(delivered_envelopes(routed_deliveries(push, store, now)))
    return d.select("event_id", "topic", F.col("_k.occurred_at").alias("occurred_at"),
                    F.col("_k.patient_ref").alias("patient_ref"),
                    F.col("_k.resource_type").alias("resource_type"),
                    F.col("_k.resource_id").alias("resource_id"), F.col("_k.resource").alias("resource"),
                    F.col("_k.published_at").alias("published_at"))


def parse_events(envelopes: DataFrame) -> DataFrame:
    """Envelopes as a typed event table; nothing in it can raise."""
    ok = F.coalesce(json_kind(F.col("resource")) == "object", F.lit(False))
    return envelopes.select(
        "event_id", "topic", utc_timestamp("occurred_at").alias("occurred_at_ts"), "resource_type",
        "resource_id", strip_reference(F.col("patient_ref"), "Patient").alias("patient_id"),
        F.when(ok, F.try_variant_get(F.try_parse_json("resource"), "$.status", "string")).alias("status"),
        ok.alias("resource_ok"))


# The seventeen fields of the event contract.
CONTRACT_FIELDS = ("event_id", "topic", "occurred_at", "published_at", "patient_ref", "encounter_ref",
                   "visit_number", "facility", "department", "bed_ref", "correlation_id",
                   "resource_type", "resource_id", "resource", "content_schema", "sequence", "provenance")
REQUIRED_FIELDS = ("event_id", "topic", "occurred_at", "published_at", "resource_type", "resource",
                   "provenance")
PROVENANCE_FIELDS = ("source_system", "logic_id", "inputs_span")
_RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})$"


def envelope_json(envelopes: DataFrame) -> DataFrame:
    """Envelopes as published: one JSON object per event (nulls kept)."""
    ts = F.date_format("published_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    body = F.struct(
        "event_id", "topic", "occurred_at", ts.alias("published_at"), "patient_ref", "resource_type",
        "resource_id", "resource",
        F.struct(F.lit(SOURCE_SYSTEM).alias("source_system"), F.lit(LOGIC_ID).alias("logic_id"),
                 F.concat(F.lit("["), F.col("occurred_at"), F.lit(","), ts, F.lit("]")).alias("inputs_span"),
                 F.lit(None).cast("string").alias("trace")).alias("provenance"))
    return envelopes.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def validate_event_contract(envelope_texts: DataFrame) -> DataFrame:
    """Every contract rule each JSON envelope breaks, sorted."""
    v = F.try_parse_json(F.col("json"))
    keys = F.coalesce(F.json_object_keys("json"), F.array().cast("array<string>"))

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get(v, path, "variant")), F.lit("ABSENT"))

    def present(f: str) -> Column:
        return F.array_contains(keys, f) & (kind(f"$.{f}") != "VOID")

    rules = []
    for f in REQUIRED_FIELDS:
        rules.append(F.when(~present(f), F.lit(f"missing:{f}")))
        if f != "provenance":
            rules.append(F.when(present(f) & (kind(f"$.{f}") != "STRING"), F.lit(f"type:{f}")))
    for f in ("occurred_at", "published_at"):
        text = F.try_variant_get(v, f"$.{f}", "string")
        rules.append(F.when(present(f) & (kind(f"$.{f}") == "STRING") & ~text.rlike(_RFC3339),
                            F.lit(f"format:{f}")))
    for f in PROVENANCE_FIELDS:
        rules.append(F.when(present("provenance") & (kind(f"$.provenance.{f}") != "STRING"),
                            F.lit(f"missing:provenance.{f}")))
    seq = kind("$.sequence")
    seq_ok = seq.isin("TINYINT", "SMALLINT", "INT", "BIGINT") & (
        F.try_variant_get(v, "$.sequence", "bigint") >= 0)
    rules.append(F.when(present("sequence") & ~seq_ok, F.lit("range:sequence")))
    allowed = F.array(*[F.lit(f) for f in CONTRACT_FIELDS])
    extras = F.transform(F.array_except(keys, allowed), lambda k: F.concat(F.lit("extra:"), k))
    violations = F.array_sort(F.concat(F.filter(F.array(*rules), lambda r: r.isNotNull()), extras))
    return envelope_texts.select(
        F.try_variant_get(v, "$.event_id", "string").alias("event_id"),
        F.try_variant_get(v, "$.topic", "string").alias("topic"),
        violations.alias("violations"), (F.size(violations) == 0).alias("valid"))


def topic_quality(envelopes: DataFrame, now: str = "2027-01-01 00:00:00") -> DataFrame:
    """Per topic: volume, distinct patients, freshness and null rates."""
    occ = utc_timestamp("occurred_at")
    agg = envelopes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("patient_ref").alias("patients"),
        F.max(occ).alias("last_occurred"),
        F.avg(F.when(F.col("patient_ref").isNull(), 1.0).otherwise(0.0)).alias("patient_ref_null_rate"),
        F.avg(F.when(occ.isNull(), 1.0).otherwise(0.0)).alias("occurred_unparsed_rate"))
    return agg.select("topic", "events", "patients", "last_occurred",
                      hours_between("last_occurred", F.lit(now).cast("timestamp")).alias("freshness_hours"),
                      "patient_ref_null_rate", "occurred_unparsed_rate")


def event_replay(envelopes: DataFrame, start: str = "2026-12-01 00:00:00", speed: float = 60.0) -> DataFrame:
    """Envelopes in clinical-time order with a publish time compressed by
    ``speed`` from ``start``, bucketed by UTC day."""
    e = envelopes.where(F.col("occurred_ts").isNotNull())
    first = e.select(F.min(F.unix_micros("occurred_ts"))).scalar()
    ranked = sequence_within(e.select("event_id", "topic", "occurred_ts", "name", "version_id"), [],
                             ["occurred_ts", "event_id", "topic", "name", "version_id"], name="replay_seq")
    offset = F.floor((F.unix_micros("occurred_ts") - first) / F.lit(speed)).cast("long")
    return ranked.select("event_id", "topic", "occurred_ts", F.to_date("occurred_ts").alias("day"),
                         "replay_seq",
                         F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + offset)
                         .alias("publish_at"))


def inpatient_stage_times(store: DataFrame) -> DataFrame:
    """Arrival, in-progress and discharge times of each inpatient stay from
    its store versions, with the stay length in hours."""
    enc = store.where(F.col("resource_type") == "Encounter").select(
        "name", "resource_id", "version_id", "last_updated",
        F.upper(_j("resource", "$.class.code")).alias("_class"),
        F.lower(_j("resource", "$.status")).alias("_status"),
        _j("resource", "$.subject.reference").alias("_subject"),
        utc_timestamp(_j("resource", "$.period.start")).alias("_start"),
        utc_timestamp(_j("resource", "$.period.end")).alias("_end"))
    done = F.col("_status").isin("finished", "completed")
    g = enc.groupBy("name").agg(
        F.max(F.col("_class") == "IMP").alias("_imp"),
        F.max_by("resource_id", "version_id").alias("resource_id"),
        F.max_by("_subject", "version_id").alias("patient_ref"),
        F.min(F.when(F.col("_status") == "arrived", F.col("last_updated"))).alias("arrived_at"),
        F.min(F.when(F.col("_status") == "in-progress", F.col("last_updated"))).alias("in_progress_at"),
        F.max_by(F.when(done, F.struct("_end", "_start")), F.when(done, F.col("version_id"))).alias("_d"),
        F.count(F.lit(1)).alias("versions"))
    return (g.where("_imp")
            .select("resource_id", "patient_ref", "arrived_at", "in_progress_at",
                    F.col("_d._end").alias("discharged_at"),
                    hours_between("_d._start", "_d._end").alias("stay_hours"), "versions"))


INPATIENT_STAGE_TIMES_SQL = """
WITH e AS (
  SELECT name, resource_id, version_id, last_updated,
         upper(json_extract_string(resource, '$.class.code')) AS cls,
         lower(json_extract_string(resource, '$.status')) AS st,
         json_extract_string(resource, '$.subject.reference') AS subj,
         TRY_CAST(json_extract_string(resource, '$.period.start') AS TIMESTAMPTZ) AS ps,
         TRY_CAST(json_extract_string(resource, '$.period.end') AS TIMESTAMPTZ) AS pe
  FROM fhir_resources WHERE resource_type = 'Encounter'),
g AS (
  SELECT name, bool_or(coalesce(cls = 'IMP', false)) AS imp,
         max_by(resource_id, version_id) AS resource_id, max_by(subj, version_id) AS patient_ref,
         min(last_updated) FILTER (WHERE st = 'arrived') AS arrived_at,
         min(last_updated) FILTER (WHERE st = 'in-progress') AS in_progress_at, count(*) AS versions
  FROM e GROUP BY name),
d AS (SELECT name, max_by(pe, version_id) AS pe, max_by(ps, version_id) AS ps FROM e
      WHERE st IN ('finished', 'completed') GROUP BY name)
SELECT g.resource_id, g.patient_ref, g.arrived_at, g.in_progress_at, d.pe AS discharged_at,
       (epoch_us(d.pe) - epoch_us(d.ps)) / 3600000000.0 AS stay_hours, g.versions
FROM g LEFT JOIN d USING (name) WHERE g.imp
"""


def lab_turnaround(store: DataFrame, max_days: int = 7) -> DataFrame:
    """Minutes from a result's first preliminary version to its first final
    version; pairs more than ``max_days`` apart are dropped."""
    obs = store.where(F.col("resource_type") == "Observation").withColumn(
        "_status", F.lower(_j("resource", "$.status")))
    g = obs.groupBy("name").agg(
        F.min("resource_id").alias("resource_id"),
        F.min(F.when(F.col("_status") == "preliminary", F.col("last_updated"))).alias("prelim_at"),
        F.min(F.when(F.col("_status") == "final", F.col("last_updated"))).alias("final_at"))
    return (g.where(F.col("prelim_at").isNotNull() & F.col("final_at").isNotNull()
                    & (F.col("final_at") <= F.col("prelim_at") + F.make_dt_interval(F.lit(max_days))))
            .select("resource_id", "prelim_at", "final_at",
                    (hours_between("prelim_at", "final_at") * 60).alias("turnaround_minutes")))


LAB_TURNAROUND_SQL = """
WITH o AS (SELECT name, resource_id, last_updated, lower(json_extract_string(resource, '$.status')) AS st
           FROM fhir_resources WHERE resource_type = 'Observation'),
g AS (SELECT name, min(resource_id) AS resource_id,
             min(last_updated) FILTER (WHERE st = 'preliminary') AS prelim_at,
             min(last_updated) FILTER (WHERE st = 'final') AS final_at FROM o GROUP BY name)
SELECT resource_id, prelim_at, final_at,
       (epoch_us(final_at) - epoch_us(prelim_at)) / 60000000.0 AS turnaround_minutes
FROM g WHERE prelim_at IS NOT NULL AND final_at IS NOT NULL AND final_at <= prelim_at + INTERVAL 7 DAY
"""


# Jobs over a folder of tables --------------------------------------------

def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, "push_messages"), read_table(spark, folder, "fhir_resources")


def decode_notifications_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode_notifications(read_table(spark, folder, "push_messages"))


def resolve_notification_resources_job(spark: SparkSession, folder: str) -> DataFrame:
    push, store = _tables(spark, folder)
    return resolve_notification_resources(decode_notifications(push), store)


def route_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_events(read_table(spark, folder, "fhir_resources"))


def build_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_envelopes(read_table(spark, folder, "fhir_resources"))


def notification_dispositions_job(spark: SparkSession, folder: str) -> DataFrame:
    return notification_dispositions(routed_deliveries(*_tables(spark, folder)))


def dedupe_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    d = dedupe_envelopes(delivered_envelopes(routed_deliveries(*_tables(spark, folder))))
    return d.select("event_id", "topic", "resource_sha", F.col("_k.published_at").alias("published_at"),
                    "copies")


def parse_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return parse_events(build_envelopes(read_table(spark, folder, "fhir_resources")))


def validate_event_contract_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_event_contract(envelope_json(build_envelopes(read_table(spark, folder, "fhir_resources"))))


def topic_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return topic_quality(bridge_batch(*_tables(spark, folder)))


def event_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    return event_replay(build_envelopes(read_table(spark, folder, "fhir_resources")))


def inpatient_stage_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return inpatient_stage_times(read_table(spark, folder, "fhir_resources"))


def lab_turnaround_job(spark: SparkSession, folder: str) -> DataFrame:
    return lab_turnaround(read_table(spark, folder, "fhir_resources"))
