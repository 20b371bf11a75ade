"""The propane distributor's landing job: its source tables and table specs.

The operational database is catalog ``erp_sql_catalog``, schema ``dbo``.  When
the source is a folder of Parquet tables (one per source table), the map below
says which table holds which source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.model import FULL, INCR, TableName, TableSpec
from landfall.sources.tables import ParquetFolderSource

CATALOG = "erp_sql_catalog"
SCHEMA = "dbo"

# Source table name -> Parquet table standing in for it.
SOURCE_TABLES = {
    "Customer": "customer_master.parquet",
    "CustomerAddress": "customer_address.parquet",
    "Tank": "propane_tank.parquet",
    "TankReading": "tank_reading.parquet",
    "DeliveryLineItem": "delivery_line.parquet",
    "ProductCatalog": "product_catalog.parquet",
    "Route": "route_master.parquet",
    "PriceTier": "price_tier.parquet",
}


def spec(table: str, pk: str, watermark: str | None, load_type: str, slices: int) -> TableSpec:
    return TableSpec(CATALOG, SCHEMA, table, pk, watermark, load_type, slices)


# The eight table specs of the job's configuration.
CUSTOMER = spec("Customer", "CustomerId", "ModifiedDate", INCR, 4)
TANK = spec("Tank", "TankId", "ModifiedDate", INCR, 4)
CUSTOMER_ADDRESS = spec("CustomerAddress", "CustomerId,AddressId", "ModifiedDate", INCR, 4)
DELIVERY_LINE = spec("DeliveryLineItem", "DeliveryId,LineNumber", "ModifiedDate", INCR, 4)
TANK_READING = spec("TankReading", "TankId,SensorId,ReadingTimestamp", "ReadingTimestamp", INCR, 8)
PRODUCT_CATALOG = spec("ProductCatalog", "ProductId", None, FULL, 1)
ROUTE = spec("Route", "RouteId", None, FULL, 1)
PRICE_TIER = spec("PriceTier", "ProductId,TierCode,EffectiveDate", None, FULL, 1)

# The scheduled job lands these six: four incremental, two full.
JOB_SPECS = (CUSTOMER, TANK, CUSTOMER_ADDRESS, TANK_READING, PRODUCT_CATALOG, ROUTE)

# The incremental sources, with their watermark columns.
INCREMENTAL_SPECS = (CUSTOMER, TANK, CUSTOMER_ADDRESS, TANK_READING, DELIVERY_LINE)

ADDRESS = TableName(CATALOG, SCHEMA, "CustomerAddress")
ADDRESS_KEYS = ["CustomerId", "AddressId"]
ADDRESS_COLUMNS = [
    "CustomerId",
    "AddressId",
    "AddressType",
    "Line1",
    "Line2",
    "City",
    "StateCode",
    "PostalCode",
    "Latitude",
    "Longitude",
    "IsPrimary",
    "ModifiedDate",
]


def erp_source(source_dir: str) -> ParquetFolderSource:
    """The ERP database as a folder of Parquet tables."""
    return ParquetFolderSource(source_dir, SOURCE_TABLES, catalog=CATALOG, schema=SCHEMA)


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One Parquet table of ``source_dir`` by its table name (e.g. ``ingest_ledger``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
