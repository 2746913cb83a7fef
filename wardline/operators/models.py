"""Predictive jobs: emergency return risk, arrival forecasts, vital anomalies."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import completed_years, parse_number
from wardline.operators.selections import ed_encounters
from wardline.operators.visits import ed_visit_features, return_visits
from wardline.session import new_run_dir
from wardline.sources.tables import read_tables

RETURN_FEATURES = ("labs_last_7d", "procedures_last_30d", "gender", "age")


def return_training_rows(encounters: DataFrame, observations: DataFrame, procedures: DataFrame,
                         patients: DataFrame, holdout_year: int = 2026) -> DataFrame:
    """Emergency visit features with the 7-day return label and hold-out flag."""
    feats = ed_visit_features(encounters, observations, procedures, patients)
    returns = (return_visits(encounters).where(F.col("kind") == "ed")
               .join(encounters.select("Id", F.col("START").alias("ed_start")), "Id")
               .groupBy("PATIENT", "ed_start").agg(F.max(F.col("returned").cast("int")).alias("label")))
    return (feats.join(returns, ["PATIENT", "ed_start"], "left")
            .select("PATIENT", "ed_start", "labs_last_7d", "procedures_last_30d",
                    F.coalesce("gender", F.lit("unknown")).alias("gender"),
                    completed_years("birthdate", "ed_start").alias("age"),
                    F.coalesce("label", F.lit(0)).cast("int").alias("label"),
                    (F.year("ed_start") == holdout_year).alias("in_holdout")))


def train_return_model(rows: DataFrame, seed: int = 42) -> PipelineModel:
    """Logistic regression on the visit features (gender one-hot, age
    imputed by its training mean), fitted on rows outside the hold-out."""
    train = rows.where(~F.col("in_holdout"))
    mean_age = train.select(F.avg("age")).first()[0] or 0.0
    prepared = train.withColumn("age_f", F.coalesce(F.col("age").cast("double"), F.lit(mean_age)))
    stages = [StringIndexer(inputCol="gender", outputCol="gender_i", handleInvalid="keep",
                            stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=["gender_i"], outputCols=["gender_v"], handleInvalid="keep"),
              VectorAssembler(inputCols=["labs_last_7d", "procedures_last_30d", "age_f", "gender_v"],
                              outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100,
                                 tol=1e-9)]
    model = Pipeline(stages=stages).fit(prepared)
    model._wardline_mean_age = mean_age
    return model


def score_returns(model: PipelineModel, rows: DataFrame, mean_age: float) -> DataFrame:
    scored = model.transform(rows.withColumn(
        "age_f", F.coalesce(F.col("age").cast("double"), F.lit(mean_age))))
    p = F.get(vector_to_array(F.col("probability")), 1)
    return scored.select("PATIENT", "ed_start", "label", "in_holdout", p.alias("probability"))


def ed_return_risk_model(spark: SparkSession, encounters: DataFrame, observations: DataFrame,
                         procedures: DataFrame, patients: DataFrame, out_dir: str) -> DataFrame:
    """Train, save and apply the return-visit model; writes the model, its
    feature list and hold-out log loss and AUC under ``out_dir``."""
    rows = return_training_rows(encounters, observations, procedures, patients).cache()
    model = train_return_model(rows)
    mean_age = model._wardline_mean_age
    model.write().overwrite().save(f"{out_dir}/model")
    scored = score_returns(model, rows, mean_age).cache()
    hold = scored.where("in_holdout")
    metrics = {"features": list(RETURN_FEATURES), "age_fill": mean_age}
    if hold.select("label").distinct().count() == 2:
        auc_in = hold.select(F.col("label").cast("double"), array_to_vector(
            F.array(1 - F.col("probability"), F.col("probability"))).alias("rawPrediction"))
        metrics["holdout_auc"] = BinaryClassificationEvaluator(labelCol="label").evaluate(auc_in)
    eps = 1e-15
    p = F.least(F.greatest(F.col("probability"), F.lit(eps)), F.lit(1 - eps))
    loss = hold.select(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    metrics["holdout_log_loss"] = loss
    metrics["holdout_rows"] = hold.count()
    spark.createDataFrame([(json.dumps(metrics),)], "report string").coalesce(1).write.mode(
        "overwrite").text(f"{out_dir}/report")
    return scored


def daily_forecast(daily: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast ``arrivals`` of the ``horizon_days`` after the last ``day`` of a
    daily series (days without a row count as 0): a straight trend through the
    whole series plus the mean distance of each weekday from it, with a normal
    95% band. The series has one row per day, so it is small at any scale."""
    ends = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("last is not null")
    history = (ends.select("first", F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left")
               .fillna({"arrivals": 0}).withColumn("t", F.datediff("day", "first")))
    trend = history.agg(F.coalesce(F.regr_slope("arrivals", "t"), F.lit(0.0)).alias("slope"),
                        F.avg("t").alias("mid"), F.avg("arrivals").alias("level"))
    line = F.col("level") + F.col("slope") * (F.col("t") - F.col("mid"))
    by_weekday = history.join(trend).withColumn("off", F.col("arrivals") - line).groupBy(
        F.dayofweek("day").alias("weekday")).agg(F.avg("off").alias("shift"), F.stddev_samp("off").alias("sd"))
    future = ends.select("first", F.explode(F.sequence(
        F.date_add("last", 1), F.date_add("last", horizon_days))).alias("day")).withColumns(
        {"t": F.datediff("day", "first"), "weekday": F.dayofweek("day")})
    forecast = F.greatest(line + F.coalesce("shift", F.lit(0.0)), F.lit(0.0))
    band = 1.96 * F.coalesce("sd", F.lit(0.0))
    return future.join(trend).join(by_weekday, "weekday", "left").select(
        "day", forecast.alias("forecast"), F.greatest(forecast - band, F.lit(0.0)).alias("lower"),
        (forecast + band).alias("upper"))


def ed_arrival_forecast(encounters: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Daily emergency arrivals expected after the last day seen."""
    return daily_forecast(ed_encounters(encounters).where("START is not null").groupBy(
        F.to_date("START").alias("day")).agg(F.count(F.lit(1)).alias("arrivals")), horizon_days)


MONITORED_CODES = ("8867-4", "59408-5")


def vital_anomalies(observations: DataFrame, codes=MONITORED_CODES, threshold: float = 3.5) -> DataFrame:
    """Score each monitored reading against the patient's own baseline.

    The baseline per (patient, code) is the median and the median absolute
    deviation (approximate, bounded rank error), robust to the anomalies
    themselves; the score is the modified z = 0.6745 (x - median) / MAD.
    """
    r = (observations.where(F.col("CODE").isin(*codes) & (F.col("TYPE") == "numeric"))
         .select("PATIENT", "CODE", "DATE", parse_number("VALUE").alias("value"))
         .where(F.col("value").isNotNull()))
    med = r.groupBy("PATIENT", "CODE").agg(F.percentile_approx("value", 0.5, 1000).alias("median"),
                                           F.count(F.lit(1)).alias("readings"))
    dev = r.join(med, ["PATIENT", "CODE"]).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy("PATIENT", "CODE").agg(F.percentile_approx("_dev", 0.5, 1000).alias("mad"))
    scored = dev.join(mad, ["PATIENT", "CODE"])
    z = F.when(F.col("mad") > 0, 0.6745 * (F.col("value") - F.col("median")) / F.col("mad"))
    return scored.select("PATIENT", "CODE", "DATE", "value", "median", "mad", "readings",
                         z.alias("score"), F.coalesce(F.abs(z) >= threshold, F.lit(False)).alias("anomaly"))


# Jobs over a folder of tables --------------------------------------------

def ed_return_risk_model_job(spark: SparkSession, folder: str) -> DataFrame:
    enc, obs, proc, pat = read_tables(spark, folder, "encounters", "observations", "procedures", "patients")
    return ed_return_risk_model(spark, enc, obs, proc, pat, new_run_dir(spark, "ed_return_model"))


def ed_arrival_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return ed_arrival_forecast(*read_tables(spark, folder, "encounters"))


def vital_anomaly_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    return vital_anomalies(*read_tables(spark, folder, "observations"))
