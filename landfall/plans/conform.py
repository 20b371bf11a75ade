"""Sensor readings made fit for analysis: clean rows, and invalid ones with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.keyed import latest_per_key
from landfall.plans import storage
from landfall.plans.propane import read

READING_KEYS = ["TankId", "SensorId", "ReadingTimestamp"]
REASON = "quarantine_reason"

# Which version of each reading stays; its other columns follow from it where no two versions arrived at once.
KEPT_READINGS_SQL = """
SELECT TankId, SensorId, ReadingTimestamp, MAX(InsertedAt) AS InsertedAt
FROM tank_reading
WHERE TankId IN (SELECT TankId FROM propane_tank)
  AND (LevelPct IS NULL OR (LevelPct BETWEEN 0 AND 100 AND NOT isnan(LevelPct)))
GROUP BY TankId, SensorId, ReadingTimestamp
"""


def judged_readings(readings: DataFrame, tanks: DataFrame) -> DataFrame:
    """All readings with their tank's owner and, if they are invalid, the reason (else NULL).

    A reading is invalid if its tank is unknown or its level is no percentage.
    An unknown level is valid.
    """
    owners = tanks.select("TankId", "CustomerId").groupBy("TankId").agg(F.max("CustomerId").alias("CustomerId"), F.lit(True).alias("known"))
    level = F.col("LevelPct")
    reason = (
        F.when(F.col("known").isNull(), "unknown tank")
        .when(F.isnan(level), "level is not a number")
        .when((level < 0) | (level > 100), "level outside 0 to 100")
    )
    return readings.join(owners, "TankId", "left").select(*readings.columns, "CustomerId", reason.alias(REASON))


def clean_readings(valid: DataFrame) -> DataFrame:
    """The valid row with the latest ``InsertedAt`` of each key.

    Rows meet by key before they are reduced: few readings have corrections, so
    reducing them where they are read would only hold a whole file in memory.
    """
    return latest_per_key(valid.repartition(*READING_KEYS), READING_KEYS, ["InsertedAt"])


def conform_readings(spark: SparkSession, readings: DataFrame, tanks: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the clean readings and the quarantined ones, under ``clean`` and ``quarantine``.

    Each key keeps its valid row with the latest ``InsertedAt``, so an invalid
    correction never replaces a valid reading.  The other valid rows are
    superseded by it; every invalid row is kept, repeats included.  The source is
    read once: all rows are judged and written first, and both tables follow from that.
    """
    judged = f"{path}/judged"
    judged_readings(readings, tanks).write.parquet(judged)
    rows, valid = spark.read.parquet(judged), F.col(REASON).isNull()
    rows.where(~valid).write.parquet(f"{path}/quarantine")
    clean_readings(rows.where(valid).drop(REASON)).write.parquet(f"{path}/clean")
    return spark.read.parquet(f"{path}/clean"), spark.read.parquet(f"{path}/quarantine")


def conform_tank_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid reading with its latest correction and the tank's owner."""
    path = storage.work_dir(spark, "conformed-readings")
    clean, _ = conform_readings(spark, read(spark, source_dir, "tank_reading"), read(spark, source_dir, "propane_tank"), path)
    return clean
