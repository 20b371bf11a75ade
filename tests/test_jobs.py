"""Laws of the jobs over the source tables, checked against brute-force versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.plans import landing_jobs, ledger_reports, profiling
from landfall.plans.propane import TANK_READING
from tests.oracle import rows_of_sql


def test_heavy_keys(spark, sf01, duck01):
    got = {r.TankId: r.share for r in profiling.approx_heavy_keys(spark, sf01).collect()}
    _, exact = rows_of_sql(
        duck01, "SELECT TankId, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM tank_reading) FROM tank_reading GROUP BY 1"
    )
    shares = {k: float(s) for (k, s) in exact}
    for k, s in shares.items():
        if s >= 0.02:
            assert k in got
        if s < 0.005:
            assert k not in got
    for k, s in got.items():
        assert abs(s - shares[k]) <= 0.05 * shares[k]


def test_watermark_cut_points(spark, sf01, duck01):
    cuts = sorted((r.k, r.cut) for r in profiling.approx_watermark_quantiles(spark, sf01).collect())
    assert [k for k, _ in cuts] == list(range(1, 8))
    n = duck01.execute("SELECT COUNT(*) FROM tank_reading").fetchone()[0]
    previous = None
    for k, cut in cuts:
        below = duck01.execute("SELECT COUNT(*) FROM tank_reading WHERE ReadingTimestamp <= ?", [cut]).fetchone()[0]
        assert abs(below - k * n / 8) <= 0.01 * n
        assert previous is None or cut >= previous
        previous = cut


def test_distinct_key_estimates(spark, sf01):
    got = {r.source_table: (r.total_rows, r.distinct_keys) for r in profiling.approx_distinct_keys(spark, sf01).collect()}
    for spec in (TANK_READING,):
        df = spark.read.parquet(f"{sf01}/tank_reading.parquet")
        exact = df.groupBy(*spec.key_columns).count().count()
        total, est = got[spec.source_table]
        assert total == df.count() and abs(est - exact) <= 0.05 * exact
    assert set(got) == {"Customer", "Tank", "CustomerAddress", "TankReading", "DeliveryLineItem"}


def test_slices(spark, sf01):
    single = profiling.slice_single_key(spark, sf01).collect()
    assert {r.slice for r in single} == {0, 1, 2, 3}
    composite = profiling.slice_composite_key(spark, sf01)
    per = composite.groupBy("slice").count().collect()
    assert len(per) == 8 and sum(r["count"] for r in per) == composite.count()
    by_key = composite.groupBy("TankId", "SensorId", "ReadingTimestamp").agg(F.countDistinct("slice").alias("n"))
    assert by_key.where("n > 1").count() == 0
    report = profiling.slice_balance_report(spark, sf01).collect()
    totals = {}
    for r in report:
        totals[r.source_table] = totals.get(r.source_table, 0) + r.rows
    assert totals["TankReading"] == spark.read.parquet(f"{sf01}/tank_reading.parquet").count()
    assert sorted(r.slice for r in report if r.source_table == "Customer") == [0, 1, 2, 3]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_late_rows_match_day_by_day_runs(spark, sf):
    from tests.conftest import data_root

    source = f"{data_root()}/{sf}"
    pdf = spark.read.parquet(f"{source}/tank_reading.parquet").select(
        "TankId", "SensorId", "ReadingTimestamp", "InsertedAt"
    ).toPandas()
    pdf["seen"] = False
    cursor = None
    expected = []
    day = dt.datetime(2025, 1, 1, 2)
    while day <= dt.datetime(2025, 4, 20, 2):
        new = pdf[(~pdf.seen) & (pdf.InsertedAt <= day)]
        pdf.loc[new.index, "seen"] = True
        if cursor is not None:
            missed = new[new.ReadingTimestamp <= cursor]
            expected += [tuple(r) + (cursor,) for r in missed[["TankId", "SensorId", "ReadingTimestamp", "InsertedAt"]].itertuples(index=False)]
            new = new[new.ReadingTimestamp > cursor]
        if len(new):
            top = new.ReadingTimestamp.max().to_pydatetime()
            cursor = top if cursor is None else max(cursor, top)
        day += dt.timedelta(days=1)
    got = [tuple(r) for r in landing_jobs.late_rows_missed(spark, source).collect()]
    norm = lambda rows: sorted((a, b, c.replace(tzinfo=None) if hasattr(c, "replace") else c, str(d), str(e)) for a, b, c, d, e in rows)
    assert len(got) == len(expected)
    assert norm(got) == norm([(a, b, c.to_pydatetime(), d.to_pydatetime(), e) for a, b, c, d, e in expected])


def test_backfill_and_bounded_runs(spark, sf01, duck01):
    n, top = duck01.execute("SELECT COUNT(*), MAX(ReadingTimestamp) FROM tank_reading").fetchone()
    runs = sorted(tuple(r) for r in landing_jobs.backfill_in_windows(spark, sf01).collect())
    assert sum(r[2] for r in runs) == n
    assert [r[0] for r in runs] == list(range(1, len(runs) + 1))
    assert runs[-1][1] >= top and runs[-2][1] < top
    for k, end, rows, mark in runs:
        assert end == dt.datetime(2025, 1, 1) + dt.timedelta(days=7 * k) and mark <= end
    until = sorted(tuple(r) for r in landing_jobs.land_incremental_until(spark, sf01).collect())
    assert until[0][2] <= dt.datetime(2025, 2, 1) and until[0][1] + until[1][1] == n


def test_table_list_outcomes(spark, sf01):
    got = sorted((r.source_catalog, r.source_schema, r.source_table, r.accepted, r.loaded, r.rows_loaded)
                 for r in landing_jobs.land_table_list(spark, sf01).collect())
    counts = {t: spark.read.parquet(f"{sf01}/{f}.parquet").count() for t, f in [
        ("Route", "route_master"), ("PriceTier", "price_tier"), ("ProductCatalog", "product_catalog"),
        ("TankReading", "tank_reading"), ("Tank", "propane_tank"), ("DeliveryLineItem", "delivery_line"),
        ("CustomerAddress", "customer_address")]}
    expected = sorted([
        ("erp_sql_catalog", "dbo", "DriverShift", False, False, None),
        ("erp_sql_catalog", "dbo", "Invoice", True, False, 0),
        ("erp_sql_catalog", "dbo", "RouteStop", True, False, 0),
        ("erp_sql_catalog", "dbo", "TaxRate", False, False, None),
        ("erp_sql_catalog", "dbo", "Customer", False, False, None),
        ("ops_sql_catalog", "dbo", "Customer", False, False, None),
        ("erp_sql_catalog", "sales", "Invoice", True, False, 0),
    ] + [("erp_sql_catalog", "dbo", t, True, True, c) for t, c in counts.items()])
    assert got == expected


def test_single_run_ledgers(spark, sf01, duck01):
    n_route = duck01.execute("SELECT COUNT(*) FROM route_master").fetchone()[0]
    opened = landing_jobs.ledger_open(spark, sf01).collect()
    assert len(opened) == 1 and opened[0].rows_loaded == n_route and opened[0].watermark_column is None
    assert opened[0].landing_path.endswith("/dbo/Route/load_type=full")
    n_tank, top = duck01.execute("SELECT COUNT(*), MAX(ModifiedDate) FROM propane_tank").fetchone()
    rows = {r.source_table: r for r in landing_jobs.ledger_record_success(spark, sf01).collect()}
    assert rows["Tank"].last_watermark_value == top and rows["Tank"].rows_loaded == n_tank
    assert rows["ProductCatalog"].last_watermark_value is None and rows["ProductCatalog"].watermark_column is None
    failed = landing_jobs.ledger_record_failure(spark, sf01).collect()
    assert len(failed) == 1 and failed[0].load_status == "FAILED" and failed[0].rows_loaded == 0
    assert failed[0].last_watermark_value is None and ": " in failed[0].error_message
    skip = sorted(landing_jobs.empty_batch_skip(spark, sf01).collect(), key=lambda r: -r.rows_loaded)
    n_cust, top_c = duck01.execute("SELECT COUNT(*), MAX(ModifiedDate) FROM customer_master").fetchone()
    assert (skip[0].rows_loaded, skip[0].folder_exists, skip[0].manifest_exists) == (n_cust, True, True)
    assert (skip[1].rows_loaded, skip[1].folder_exists, skip[1].manifest_exists) == (0, False, False)
    assert skip[0].last_watermark_value == skip[1].last_watermark_value == top_c
    n_addr = duck01.execute("SELECT COUNT(*) FROM customer_address").fetchone()[0]
    assert tuple(landing_jobs.batch_row_count(spark, sf01).first()) == (n_addr, n_addr, n_addr)
    arg = landing_jobs.land_from_job_arguments(spark, sf01).first()
    assert (arg.rows_loaded, arg.last_watermark_value, arg.load_status) == (n_tank, top, "SUCCESS")


def test_job_six_tables(spark, sf01, duck01):
    rows = {r.source_table: r for r in landing_jobs.land_job_six_tables(spark, sf01).collect()}
    assert set(rows) == {"Customer", "Tank", "CustomerAddress", "TankReading", "ProductCatalog", "Route"}
    assert all(r.load_status == "SUCCESS" and r.error_message is None for r in rows.values())
    pending = {r.source_table: r.pending_rows for r in profiling.watermark_freshness_lag(spark, sf01).collect()}
    for t in ("Customer", "Tank", "CustomerAddress", "TankReading"):
        assert rows[t].rows_loaded == pending[t]
    assert rows["Route"].rows_loaded == duck01.execute("SELECT COUNT(*) FROM route_master").fetchone()[0]
    assert rows["Route"].last_watermark_value is None and rows["Route"].watermark_column is None


def test_volume_anomalies_flag_outliers(spark, sf01):
    scored = ledger_reports.run_volume_anomaly(spark, sf01).collect()
    assert scored and all(
        r.is_anomaly == (abs(r.robust_z) > 3.5 if r.mad_rows > 0 else r.rows_loaded != r.median_rows) for r in scored
    )


def test_spec_checks(spark, sf01):
    parsed = {r.source_table: r.key_parts for r in profiling.spec_key_parse(spark, sf01).collect()}
    assert parsed["RouteStop"] == ["RouteId", "StopSeq"]
    reserved = sorted(tuple(r) for r in profiling.reserved_column_check(spark, sf01).collect())
    assert ("address_increment", "_ingest_run_id", "audit") in reserved
    assert ("address_increment", "run_id", "folder") in reserved
    assert ("table_spec", "load_type", "folder") in reserved


def test_landing_file_report_counts_landed_rows(spark, sf01):
    report = landing_jobs.landing_file_report(spark, sf01).collect()
    assert {r.source_table for r in report} == {"Customer", "Tank", "CustomerAddress", "TankReading", "ProductCatalog", "Route"}
    assert all(r.files >= 1 and r.bytes > 0 and r.rows > 0 for r in report)
    pending = {r.source_table: r.pending_rows for r in profiling.watermark_freshness_lag(spark, sf01).collect()}
    incr = {r.source_table: r.rows for r in report if r.load_type == "incr"}
    assert all(incr[t] == pending[t] for t in incr)
