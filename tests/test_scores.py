import datetime as dt

from pyspark.sql import functions as F

from wardline.operators import cohorts as co


def _patients(spark, rows):
    return spark.createDataFrame(rows, "Id string, BIRTHDATE date, DEATHDATE date, GENDER string, "
                                       "RACE string, INCOME bigint")


def _obs(spark, rows):
    return spark.createDataFrame(
        [(dt.datetime(*d), p, c, v, "numeric") for d, p, c, v in rows],
        "DATE timestamp, PATIENT string, CODE string, VALUE string, TYPE string")


def test_cohort_combinators(spark):
    # Made-up patients and one made-up BMI reading.
    pats = _patients(spark, [("a", dt.date(1950, 1, 1), None, "F", "x", 1), ("b", dt.date(2000, 1, 1), None,
                                                                             "M", "y", 1),
                             ("c", dt.date(1950, 1, 1), dt.date(2020, 1, 1), "F", "x", 1)])
    obs = _obs(spark, [((2025, 1, 1), "b", "39156-5", "31")])
    crit = co.Or(co.And(co.Gender("F"), co.Age(">", 50)), co.Observation("39156-5", ">=", 30))
    got = sorted(r.Id for r in co.select_cohort(pats, crit, observations=obs).collect())
    assert got == ["a", "b"]
    dead = sorted(r.Id for r in co.select_cohort(pats, crit, observations=obs, vital="dead").collect())
    assert dead == ["c"]
    none = co.select_cohort(pats, co.Not(co.Observation("39156-5", ">=", 30)), observations=obs)
    assert sorted(r.Id for r in none.collect()) == ["a"]
