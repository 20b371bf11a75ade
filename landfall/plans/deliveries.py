"""Deliveries with what was known about their place at the time, as tax and route reports need them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.model import LOAD_TS_COL
from landfall.operators.keyed import as_of_join, latest_per_key
from landfall.plans.increments import COMMITTED_SQL, committed_address_rows
from landfall.plans.propane import ADDRESS_KEYS, read

PLACE = ["Line1", "City", "StateCode", "PostalCode"]

ADDRESS_THEN_SQL = f"""
WITH versions AS (
  SELECT * FROM ({COMMITTED_SQL}) WHERE ModifiedDate IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY CustomerId, AddressId, ModifiedDate
    ORDER BY _ingest_load_ts DESC NULLS LAST, Line1 DESC NULLS LAST, City DESC NULLS LAST,
             StateCode DESC NULLS LAST, PostalCode DESC NULLS LAST) = 1),
tanks AS (
  SELECT TankId, CustomerId, AddressId FROM propane_tank
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY TankId
    ORDER BY ModifiedDate DESC NULLS LAST, CustomerId DESC NULLS LAST, AddressId DESC NULLS LAST) = 1),
lines AS (
  SELECT d.DeliveryId, d.LineNumber, d.TankId, d.DeliveredAt, t.CustomerId, t.AddressId
  FROM delivery_line d LEFT JOIN tanks t ON d.TankId = t.TankId)
SELECT l.DeliveryId, l.LineNumber, l.TankId, l.DeliveredAt, v.Line1, v.City, v.StateCode, v.PostalCode,
       v.ModifiedDate AS address_since
FROM lines l ASOF LEFT JOIN versions v
  ON l.CustomerId = v.CustomerId AND l.AddressId = v.AddressId AND l.DeliveredAt >= v.ModifiedDate
"""


def deliveries_with_address_then(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivery line with the address that its tank had when it was delivered.

    The address follows from the tank, not from the line's customer. Lines without a tank, or from
    before the first known version of its address, have NULL there. A tank listed more than
    once counts as last modified.
    """
    tanks = latest_per_key(
        read(spark, source_dir, "propane_tank").select("TankId", *ADDRESS_KEYS, "ModifiedDate"),
        ["TankId"], ["ModifiedDate", *ADDRESS_KEYS],
    ).drop("ModifiedDate")
    lines = (
        read(spark, source_dir, "delivery_line").select("DeliveryId", "LineNumber", "TankId", "DeliveredAt")
        .join(tanks, "TankId", "left")
    )
    versions = latest_per_key(
        committed_address_rows(spark, source_dir).where("ModifiedDate is not null")
        .select(*ADDRESS_KEYS, "ModifiedDate", LOAD_TS_COL, *PLACE),
        [*ADDRESS_KEYS, "ModifiedDate"], [LOAD_TS_COL, *PLACE],
    ).drop(LOAD_TS_COL).withColumnRenamed("ModifiedDate", "address_since")
    found = as_of_join(lines, versions, ADDRESS_KEYS, at="DeliveredAt", since="address_since")
    return found.select("DeliveryId", "LineNumber", "TankId", "DeliveredAt", *PLACE, "address_since")
