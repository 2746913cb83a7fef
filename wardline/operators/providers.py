"""Provider assignment by distance or quality with a doubling search radius."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import norm_lower
from wardline.sources.tables import read_tables

# Search radii in degrees: 0.125 doubling up to 32.
RADII = tuple(0.125 * 2 ** k for k in range(9))


def eligible_in_reach(patients: DataFrame, providers: DataFrame, service: str) -> DataFrame:
    """The eligible providers of ``service`` within each search radius of each
    patient: Id, level, radius, provider_id, quality and distance.

    Veterans' sites serve veterans only and indigenous health sites serve
    indigenous patients only. Distances are planar in degrees. For each
    radius ``r`` the plane is cut into ``r``-sized cells; a patient probes the
    3 x 3 cells around its own, which cover every point within ``r``, so the
    search is an equi-join on (radius, cell) against the provider directory
    (a fixed-size reference table, broadcast) instead of a pairing of every
    patient with every provider.
    """
    levels = F.sequence(F.lit(0), F.lit(len(RADII) - 1))
    prov = (providers.where(F.array_contains("services", service))
            .select("provider_id", "kind", "quality", F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
            .withColumn("level", F.explode(levels))
            .withColumn("radius", F.lit(RADII[0]) * F.pow(F.lit(2.0), F.col("level"))))
    prov_cells = F.broadcast(
        prov.select("provider_id", "kind", "quality", "_plat", "_plon", "level", "radius",
                    F.floor(F.col("_plat") / F.col("radius")).alias("_cx"),
                    F.floor(F.col("_plon") / F.col("radius")).alias("_cy")))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probes = (patients.select("Id", "LAT", "LON", "VETERAN", norm_lower("RACE").alias("_race"))
              .withColumn("level", F.explode(levels))
              .withColumn("_r", F.lit(RADII[0]) * F.pow(F.lit(2.0), F.col("level")))
              .withColumn("_o", F.explode(offsets))
              .select("Id", "LAT", "LON", "VETERAN", "_race", "level",
                      (F.floor(F.col("LAT") / F.col("_r")) + F.col("_o.dx")).alias("_cx"),
                      (F.floor(F.col("LON") / F.col("_r")) + F.col("_o.dy")).alias("_cy")))
    dist = F.sqrt((F.col("_plat") - F.col("LAT")) ** 2 + (F.col("_plon") - F.col("LON")) ** 2)
    eligible = ((F.col("kind") != "veterans") | F.coalesce(F.col("VETERAN"), F.lit(False))) & (
        (F.col("kind") != "indigenous") | F.coalesce(F.col("_race") == "indigenous", F.lit(False)))
    return (probes.join(prov_cells, ["level", "_cx", "_cy"], "inner")
            .where(eligible).withColumn("distance", dist)
            .where(F.col("distance") <= F.col("radius"))
            .select("Id", "level", "radius", "provider_id", "quality", "distance"))


def assign_nearest_provider(patients: DataFrame, providers: DataFrame,
                            service: str = "emergency") -> DataFrame:
    """The nearest eligible provider of ``service`` per patient and the
    smallest search radius that contains it."""
    best = eligible_in_reach(patients, providers, service).groupBy("Id").agg(F.min_by(
        F.struct("provider_id", "distance", "radius"),
        F.struct("level", "distance", "provider_id")).alias("_b"))
    return (patients.select("Id").join(best, "Id", "left")
            .select("Id", F.col("_b.provider_id").alias("provider_id"),
                    F.col("_b.distance").alias("distance"), F.col("_b.radius").alias("radius")))


ASSIGN_NEAREST_PROVIDER_SQL = """
WITH c AS (
  SELECT p.Id, v.provider_id, sqrt((v.lat - p.LAT) ^ 2 + (v.lon - p.LON) ^ 2) AS d
  FROM patients p, providers v
  WHERE list_contains(v.services, 'emergency')
    AND (v.kind <> 'veterans' OR coalesce(p.VETERAN, false))
    AND (v.kind <> 'indigenous' OR coalesce(lower(trim(p.RACE)) = 'indigenous', false))),
b AS (SELECT Id, provider_id, d, row_number() OVER (PARTITION BY Id ORDER BY d, provider_id) rn
      FROM c WHERE d <= 32)
SELECT p.Id, b.provider_id, b.d AS distance,
       (SELECT min(r) FROM (SELECT 0.125 * pow(2, k) AS r FROM range(9) t(k)) WHERE r >= b.d) AS radius
FROM patients p LEFT JOIN b ON b.Id = p.Id AND b.rn = 1
"""


def assign_best_provider(patients: DataFrame, providers: DataFrame, service: str = "wellness") -> DataFrame:
    """The best-rated eligible provider of ``service`` within the smallest
    search radius that has any; unrated ones come last, the nearer one wins a tie."""
    unrated_last = F.coalesce(-F.col("quality"), F.lit(1.0)).alias("rank")
    best = eligible_in_reach(patients, providers, service).groupBy("Id").agg(F.min_by(
        F.struct("provider_id", "quality", "distance", "radius"),
        F.struct("level", unrated_last, "distance", "provider_id")).alias("_b"))
    return patients.select("Id").join(best, "Id", "left").select("Id", "_b.*")


ASSIGN_BEST_PROVIDER_SQL = """
WITH c AS (
  SELECT p.Id, v.provider_id, v.quality, sqrt((v.lat - p.LAT) ^ 2 + (v.lon - p.LON) ^ 2) AS distance
  FROM patients p, providers v
  WHERE list_contains(v.services, 'wellness')
    AND (v.kind <> 'veterans' OR coalesce(p.VETERAN, false))
    AND (v.kind <> 'indigenous' OR coalesce(lower(trim(p.RACE)) = 'indigenous', false))),
reach AS (
  SELECT Id, min(radius) AS radius
  FROM (SELECT Id, min(distance) AS nearest FROM c GROUP BY Id),
       (SELECT 0.125 * pow(2, k) AS radius FROM range(9) t(k)) WHERE radius >= nearest GROUP BY Id),
b AS (
  SELECT c.*, reach.radius,
         row_number() OVER (PARTITION BY c.Id ORDER BY quality DESC NULLS LAST, distance, provider_id) AS place
  FROM c JOIN reach ON reach.Id = c.Id AND c.distance <= reach.radius)
SELECT p.Id, b.provider_id, b.quality, b.distance, b.radius FROM patients p LEFT JOIN b ON b.Id = p.Id AND b.place = 1
"""


def assign_nearest_provider_job(spark: SparkSession, folder: str) -> DataFrame:
    return assign_nearest_provider(*read_tables(spark, folder, "patients", "providers"))


def assign_best_provider_job(spark: SparkSession, folder: str) -> DataFrame:
    return assign_best_provider(*read_tables(spark, folder, "patients", "providers"))
