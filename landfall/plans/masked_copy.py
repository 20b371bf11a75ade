"""A copy of the production tables without personal data, for development and tests.

Each column has one rule for all tables, so what was related stays so: a customer
has the same new id everywhere.  Rows are only projected while they are copied; there is no
shuffle, no table of old and new ids, and the secret is written nowhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.masking import masked_id, masked_text, secret_column
from landfall.plans.propane import read

Rule = Callable[[Column, Column], Column]


def emptied(value: Column, secret: Column) -> Column:
    """NULL for every value."""
    return F.lit(None)


# What becomes of the columns that tell who a customer is or where they live.
PERSONAL: dict[str, Rule] = {
    "CustomerId": masked_id,
    "AccountNumber": partial(masked_text, "TEST-%s"),
    "CustomerName": partial(masked_text, "Test Customer %s"),
    "Email": partial(masked_text, "test-%s@example.com"),
    "Phone": partial(masked_text, "test phone %s"),
    "Line1": partial(masked_text, "%s Test Street"),
    "Line2": partial(masked_text, "Test Unit %s"),
    "Notes": emptied,
    "Summary": emptied,
    "Latitude": emptied,
    "Longitude": emptied,
}

COPIED_TABLES = ("customer_master", "customer_address", "propane_tank", "delivery_line", "service_call")


def masked(rows: DataFrame, secret: str, rules: Mapping[str, Rule] = PERSONAL) -> DataFrame:
    """``rows`` with the rule of its name applied to each column; names, types and order stay."""
    by_name, known = {name.lower(): rule for name, rule in rules.items()}, "__secret"
    return rows.withColumn(known, secret_column(rows.sparkSession, secret)).select(*[
        by_name[f.name.lower()](F.col(f"`{f.name}`"), F.col(known)).cast(f.dataType).alias(f.name)
        if f.name.lower() in by_name else F.col(f"`{f.name}`")
        for f in rows.schema.fields
    ])


def copy_masked(
    spark: SparkSession, source_dir: str, target_dir: str, secret: str,
    tables: Iterable[str] = COPIED_TABLES, rules: Mapping[str, Rule] = PERSONAL,
) -> None:
    """Write the given tables of one folder to another, masked; a table that is there already is an error.

    The same secret gives the same new values in every run.  Ids are masked as
    64-bit numbers, so an id column needs the type bigint.
    """
    for table in tables:
        masked(read(spark, source_dir, table), secret, rules).write.parquet(f"{target_dir.rstrip('/')}/{table}.parquet")


def rows_behind_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each service call, its customer's type and how many rows every table holds for that customer.

    Equal counts before and after masking show that no relation was lost.
    """
    counts = {"addresses": "customer_address", "tanks": "propane_tank", "delivery_lines": "delivery_line", "calls": "service_call"}
    calls = read(spark, source_dir, "service_call").select("CallId", "CustomerId")
    parts = [read(spark, source_dir, "customer_master").select("CustomerId", "CustomerType", F.lit(None).cast("string").alias("part"))]
    parts += [
        read(spark, source_dir, table).select("CustomerId", F.lit(None).cast("string").alias("CustomerType"), F.lit(part).alias("part"))
        for part, table in counts.items()
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # One pass over all tables; each task sums up its own rows first, whatever a customer's share of them.
    known = rows.groupBy("CustomerId").agg(
        F.max("CustomerType").alias("CustomerType"), *[F.count_if(F.col("part") == part).alias(part) for part in counts]
    )
    return calls.join(known, "CustomerId", "left").select("CallId", "CustomerId", "CustomerType", *counts)
