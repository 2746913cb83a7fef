"""Billing: claim ledgers, entry pricing, payer choice and record trimming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years, midnight_utc, norm_lower
from wardline.operators.claims import MONEY, ClaimsRun
from wardline.operators.selections import DEATH_CERTIFICATION_CODE
from wardline.sources.tables import read_tables

AS_OF = "2026-12-01 00:00:00"


# Share of an insurer's part that its contracts with providers waive, by ownership.
WRITE_OFFS = {"Government": 0.2}


def claim_transactions(adjudicated: DataFrame, coverage: DataFrame, payers: DataFrame,
                       write_offs: dict[str, float] = WRITE_OFFS) -> DataFrame:
    """The billing ledger of each claim line with a running balance.

    Per line: the charge, the copay payment, an adjustment by what the payer's
    contract waives of its part, the payer's payment of the rest, then for a
    secondary payer a transfer out, a transfer in and its payment, then the
    patient's share (deductible and pocket) as a transfer and a payment.
    Uninsured lines pay the patient's share directly, without a transfer.
    Entries of zero amount are left out; the balance ends at zero.
    """
    basis = coverage.select(F.col("Id").alias("claim_id"), "payer", "secondary_payer", "basis")
    rate = F.lit(0.0)
    for ownership, share in write_offs.items():
        rate = F.when(F.col("ownership") == ownership, share).otherwise(rate)
    terms = F.broadcast(payers.select(F.col("payer_id").alias("payer"), rate.cast("decimal(5,4)").alias("_rate")))
    x = adjudicated.join(basis, "claim_id", "left").join(terms, "payer", "left")
    cost, copay = F.col("cost"), F.col("copay")
    waived = F.coalesce(F.round(F.col("payer_paid") * F.col("_rate"), 2), F.lit(0)).cast(MONEY)
    paid = F.col("payer_paid") - waived
    second, patient = F.col("secondary_paid"), F.col("deductible") + F.col("pocket")
    insured = F.col("covered")

    def entry(kind, amount, party, balance, when):
        return F.when(when & (amount != 0), F.struct(
            F.lit(kind).alias("type"), amount.cast(MONEY).alias("amount"), party.alias("party"),
            balance.cast(MONEY).alias("balance")))

    after_copay = cost - copay
    after_payer = after_copay - F.col("payer_paid")
    entries = F.array(
        entry("CHARGE", cost, F.lit("provider"), cost, F.lit(True)),
        entry("PAYMENT", copay, F.lit("patient"), after_copay, F.lit(True)),
        entry("ADJUSTMENT", waived, F.col("payer"), after_copay - waived, insured),
        entry("PAYMENT", paid, F.col("payer"), after_payer, insured),
        entry("TRANSFEROUT", second, F.col("payer"), after_payer, second > 0),
        entry("TRANSFERIN", second, F.col("secondary_payer"), after_payer, second > 0),
        entry("PAYMENT", second, F.col("secondary_payer"), after_payer - second, second > 0),
        entry("TRANSFEROUT", patient, F.col("payer"), after_payer - second, insured & (patient > 0)),
        entry("TRANSFERIN", patient, F.lit("patient"), after_payer - second, insured & (patient > 0)),
        entry("PAYMENT", patient, F.lit("patient"), after_payer - second - patient, patient > 0))
    return (x.select("claim_id", "line_no", F.posexplode(F.filter(entries, lambda e: e.isNotNull()))
                     .alias("_k", "_e"))
            .select("claim_id", "line_no", (F.col("_k") + 1).cast("int").alias("seq"), "_e.type",
                    "_e.amount", "_e.party", "_e.balance"))


# Default price by entry kind when a code has no cost range.
DEFAULT_PRICES = {"procedure": 500.0, "medication": 255.0, "encounter": 125.0, "immunization": 136.0}


def uniform(seed: int, *keys: Column | str) -> Column:
    """A reproducible uniform draw in [0, 1) from a hash of ``seed`` and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols]))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def triangular(u: Column, low: Column, mode: Column, high: Column) -> Column:
    """Inverse CDF of the triangular distribution at ``u``."""
    span = high - low
    split = F.when(span > 0, (mode - low) / span).otherwise(0.0)
    left = low + F.sqrt(u * span * (mode - low))
    right = high - F.sqrt((1 - u) * span * (high - mode))
    return F.when(span <= 0, mode).when(u < split, left).otherwise(right)


def price_entries(entries: DataFrame, ranges: DataFrame, factors: DataFrame | None = None,
                  seed: int = 42) -> DataFrame:
    """Draw a price per entry from its code's triangular cost range, scaled by
    the patient's regional factor (1 when unknown); codes without a range
    take the default of their kind, other kinds cost 0."""
    bounds = [F.col(c).cast("double").alias(c) for c in ("low", "mode", "high")]
    x = entries.join(ranges.select("kind", "code", *bounds), ["kind", "code"], "left")
    if factors is not None:
        x = x.join(factors.select("region", "factor"), "region", "left")
    else:
        x = x.withColumn("factor", F.lit(None).cast("double"))
    default = F.lit(0.0)
    for kind, price in DEFAULT_PRICES.items():
        default = F.when(F.col("kind") == kind, F.lit(price)).otherwise(default)
    u = uniform(seed, "kind", "entry_id")
    drawn = F.when(F.col("low").isNotNull(), triangular(u, F.col("low"), F.col("mode"), F.col("high")))
    price = F.coalesce(drawn, default) * F.coalesce(F.col("factor"), F.lit(1.0))
    return x.select("kind", "entry_id", "PATIENT", "code", "base_cost",
                    F.round(price, 2).cast(MONEY).alias("price"))


def clinical_entries(encounters: DataFrame, procedures: DataFrame, medications: DataFrame,
                     patients: DataFrame) -> DataFrame:
    """Encounters, procedures and medications as priceable entries."""
    region = patients.select(F.col("Id").alias("PATIENT"), F.col("REGION").alias("region"))
    e = encounters.select(F.lit("encounter").alias("kind"), F.col("Id").alias("entry_id"), "PATIENT",
                          F.col("CODE").alias("code"), F.col("BASE_ENCOUNTER_COST").alias("base_cost"))

    def facts(df, kind):
        return df.select(F.lit(kind).alias("kind"),
                         F.concat_ws("|", "ENCOUNTER", "CODE", F.col("START").cast("string")).alias("entry_id"),
                         "PATIENT", F.col("CODE").alias("code"), F.col("BASE_COST").alias("base_cost"))
    return (e.unionByName(facts(procedures, "procedure")).unionByName(facts(medications, "medication"))
            .join(region, "PATIENT", "left"))


POVERTY_LINE = 11000.0
END_STAGE_RENAL = "46177005"


def assign_payer(patients: DataFrame, payers: DataFrame, encounters: DataFrame,
                 conditions: DataFrame, as_of: str = AS_OF, mode: str = "best_rates",
                 seed: int = 42) -> DataFrame:
    """Each living patient's insurer at ``as_of``.

    Government plans come first: a veterans plan for veterans, a seniors plan
    from 65 or with end-stage renal disease, the provincial plan for low
    incomes (at most 1.33 times the poverty line); a patient eligible for both
    of the last two keeps the seniors plan with the provincial one as
    secondary. Otherwise a private plan the patient can afford (income above
    a year of premiums plus the deductible, within its regions) is chosen by
    the lowest expected cost (premiums plus copays for last year's visits) or
    at random; else no insurance.
    """
    t = F.lit(as_of).cast("timestamp")
    alive = F.col("DEATHDATE").isNull() | (F.col("DEATHDATE") > F.to_date(t))
    ppl = patients.where(alive).select("Id", "REGION", "VETERAN", "INCOME",
                                       completed_years("BIRTHDATE", t).alias("age"))
    esrd = (conditions.where((F.col("CODE") == END_STAGE_RENAL) & (midnight_utc("START") <= t))
            .select(F.col("PATIENT").alias("Id")).distinct().withColumn("esrd", F.lit(True)))
    visits = (encounters.where((F.col("START") <= t) & (F.col("START") > t - F.make_dt_interval(F.lit(365))))
              .groupBy(F.col("PATIENT").alias("Id")).agg(F.count(F.lit(1)).alias("visits")))
    ppl = ppl.join(esrd, "Id", "left").join(visits, "Id", "left").fillna({"esrd": False, "visits": 0})
    name = F.lower(F.col("name"))
    kind = (F.when(F.col("ownership") == "NO_INSURANCE", "none")
            .when((F.col("ownership") == "Government") & name.contains("veteran"), "veteran")
            .when((F.col("ownership") == "Government") & name.contains("senior"), "senior")
            .when((F.col("ownership") == "Government") & name.contains("provincial"), "provincial"))
    plans = payers.select("payer_id", kind.alias("_kind")).where(F.col("_kind").isNotNull())
    senior = (F.col("age") >= 65) | F.col("esrd")
    low = F.coalesce(F.col("INCOME") <= 1.33 * POVERTY_LINE, F.lit(False))
    veteran = F.coalesce(F.col("VETERAN"), F.lit(False))
    # Private plans: an equi-join on region ("*" for plans without limits).
    priv = payers.where(F.col("ownership") == "Private").select(
        "payer_id", "monthly_premium", "deductible", "default_copay",
        F.explode(F.coalesce("regions_covered", F.array(F.lit("*")))).alias("_region"))
    probes = ppl.select("Id", "INCOME", "visits", F.explode(F.array("REGION", F.lit("*"))).alias("_region"))
    yearly = F.col("monthly_premium") * 12
    offers = (probes.join(F.broadcast(priv), "_region")
              .where(F.col("INCOME") > yearly + F.col("deductible"))
              .withColumn("_cost", yearly + F.col("default_copay") * F.col("visits"))
              .withColumn("_rand", uniform(seed, "Id", "payer_id")))
    order = F.struct("_cost", "payer_id") if mode == "best_rates" else F.struct("_rand", "payer_id")
    best = offers.groupBy("Id").agg(F.min_by("payer_id", order).alias("_private"))
    rule = (F.when(veteran, "veteran").when(senior & low, "dual").when(senior, "senior")
            .when(low, "low_income").when(F.col("_private").isNotNull(), mode).otherwise("uninsured"))
    want = (F.when(F.col("rule") == "veteran", "veteran").when(F.col("rule").isin("dual", "senior"), "senior")
            .when(F.col("rule") == "low_income", "provincial").when(F.col("rule") == "uninsured", "none"))
    x = (ppl.join(best, "Id", "left").withColumn("rule", rule)
         .withColumn("_want", want).withColumn("_want2", F.when(F.col("rule") == "dual", "provincial")))
    # The plan catalogue is a fixed reference table, so it is broadcast.
    first = F.broadcast(plans.select(F.col("payer_id").alias("_gov"), F.col("_kind").alias("_want")))
    second = F.broadcast(plans.select(F.col("payer_id").alias("_gov2"), F.col("_kind").alias("_want2")))
    x = x.join(first, "_want", "left").join(second, "_want2", "left")
    return x.select("Id", "age", "INCOME", F.coalesce("_gov", "_private").alias("payer_id"),
                    F.col("_gov2").alias("secondary_payer_id"), "rule")


def trim_history(tables: dict[str, DataFrame], years: int = 10, end: str = AS_OF) -> dict[str, DataFrame]:
    """Keep the last ``years`` of each record plus what is still active.

    An entry survives when it started in ``(cutoff, end]`` or stopped after
    the cutoff; open conditions and medications always survive, and so do
    death certifications up to ``end`` with their observations. An encounter
    also survives when one of its entries does. Procedures and medications of
    removed encounters are dropped with them. An entry from outside the range
    that stops after ``end`` is still active then, so its stop becomes null.
    """
    t = F.lit(end).cast("timestamp")
    cutoff = t - F.make_dt_interval(F.lit(365 * years))

    def keep(df: DataFrame, start: str, always: Column) -> DataFrame:
        began = F.col(start).cast("timestamp")
        recent = (began > cutoff) & (began <= t)
        if "STOP" not in df.columns:
            return df.where(recent | always)
        stopped = F.col("STOP").cast("timestamp")
        active = F.coalesce((stopped > t) & ~recent, F.lit(False))
        return df.where(recent | always | F.coalesce(stopped > cutoff, F.lit(False))).withColumn(
            "STOP", F.when(~active, F.col("STOP")))

    enc, obs = tables["encounters"], tables["observations"]
    certifies = F.coalesce(F.col("CODE") == DEATH_CERTIFICATION_CODE, F.lit(False)) & (F.col("START") <= t)
    certified = enc.where(certifies).select(F.col("Id").alias("ENCOUNTER"))
    no_stop = F.col("STOP").isNull()
    conds = keep(tables["conditions"], "START", no_stop)
    meds = keep(tables["medications"], "START", no_stop)
    procs = keep(tables["procedures"], "START", F.lit(False))
    # Only older observations have to meet the death certifications.
    recent = F.coalesce((F.col("DATE") > cutoff) & (F.col("DATE") <= t), F.lit(False))
    obs = obs.where(recent).unionByName(obs.where(~recent).join(certified, "ENCOUNTER", "left_semi"))
    used = reduce(DataFrame.union, [df.select("ENCOUNTER") for df in (conds, meds, procs, obs)]).distinct().select(
        F.col("ENCOUNTER").alias("Id"), F.lit(True).alias("_used"))
    kept = keep(enc.join(used, "Id", "left"), "START", F.col("_used").isNotNull() | certifies).select(*enc.columns)
    ids = kept.select(F.col("Id").alias("ENCOUNTER"))
    return {"encounters": kept,
            "conditions": conds,
            "medications": meds.join(ids, "ENCOUNTER", "left_semi"),
            "procedures": procs.join(ids, "ENCOUNTER", "left_semi"),
            "observations": obs}


# Jobs over a folder of tables --------------------------------------------

def claim_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    run = ClaimsRun.from_folder(spark, folder)
    return claim_transactions(run.adjudicated, run.coverage, run.payers)


def price_entries_job(spark: SparkSession, folder: str) -> DataFrame:
    entries = clinical_entries(*read_tables(spark, folder, "encounters", "procedures", "medications",
                                            "patients"))
    return price_entries(entries, *read_tables(spark, folder, "cost_ranges", "region_factors"))


def assign_payer_job(spark: SparkSession, folder: str) -> DataFrame:
    return assign_payer(*read_tables(spark, folder, "patients", "payers", "encounters", "conditions"))


def trim_history_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ["encounters", "conditions", "medications", "procedures", "observations"]
    full = dict(zip(names, read_tables(spark, folder, *names)))
    trimmed = trim_history(full)
    out = None
    for n in names:
        row = trimmed[n].select(F.lit(n).alias("table"), F.count(F.lit(1)).alias("kept"))
        out = row if out is None else out.unionByName(row)
    return out
