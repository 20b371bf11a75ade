"""Known results on the shared tables: MD5 slice counts, three incremental runs, the strict bound."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from landfall.model import Run, TableName, TableSpec
from landfall.operators.landing import since
from landfall.plans.ledger import Ledger
from landfall.plans.load import load_table
from landfall.sources.tables import CatalogSource, FrameSource
from tests.conftest import data_root

# Rows landed and new mark of three runs over events, as it stood at each cut.
EVENT_RUNS = {
    "sf0.001": [(308, "2024-01-09 22:37:53.865282"), (361, "2024-01-19 20:49:38.836083"), (331, "2024-01-30 23:26:16.220708")],
    "sf0.01": [(2977, "2024-01-09 23:59:22.502824"), (3351, "2024-01-19 23:58:36.525170"), (3672, "2024-01-30 23:57:12.194062")],
}
CUTS = [dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 20), None]


@pytest.mark.parametrize("sf", sorted(EVENT_RUNS))
def test_three_incremental_runs_over_events(spark, tmp_path, sf):
    events = spark.read.parquet(os.path.join(data_root(), sf, "events.parquet"))
    spec = TableSpec("c", "dbo", "events", "event_id", "ts", "incr", 4)
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    got = []
    for k, cut in enumerate(CUTS):
        seen = events if cut is None else events.where(F.col("ts") <= F.lit(str(cut)).cast("timestamp_ntz"))
        rec = load_table(spark, spec, FrameSource({"events": seen}), str(tmp_path / "l"), ledger,
                         Run.named(f"events/{sf}/{k}", dt.datetime(2024, 2, 1 + k))).record
        got.append((rec["rows_loaded"], str(rec["last_watermark_value"])))
    assert got == EVENT_RUNS[sf]


def test_strict_bound_on_tied_dates(spark, sf01):
    orders = spark.read.parquet(os.path.join(sf01, "orders.parquet"))
    assert since(orders, "o_orderdate", dt.datetime(1998, 1, 1)).count() == 8194


def test_catalog_source_resolves_awkward_names(spark):
    url = f"jdbc:derby:memory:names_{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    data = spark.createDataFrame([(1, "x")], "id int, v string")
    data.write.jdbc(url, '"dbo"."o\'brien.x y"', properties={"driver": driver})
    catalog = f"erp_{uuid.uuid4().hex[:6]}"
    spark.conf.set(f"spark.sql.catalog.{catalog}", "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    spark.conf.set(f"spark.sql.catalog.{catalog}.url", url)
    spark.conf.set(f"spark.sql.catalog.{catalog}.driver", driver)
    name = TableName(catalog, "dbo", "o'brien.x y")
    got = CatalogSource().read(spark, name, ["id"], 1).collect()
    assert [tuple(r) for r in got] == [(1, "x")]
