"""Properties over generated inputs (all rows are made up for the tests)."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from landfall.model import Run, TableSpec
from landfall.plans.increments import read_committed
from landfall.plans.landing import TableLayout
from landfall.plans.ledger import Ledger
from landfall.plans.ledger_reports import cursor_history
from landfall.plans.load import load_table
from landfall.sources.tables import FrameSource

FAST = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2025, 1, 1)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    gaps=st.lists(st.integers(1, 3), min_size=4, max_size=30),
    cuts=st.lists(st.integers(0, 40), min_size=1, max_size=3),
)
def test_committed_increments_equal_an_append_only_source(spark, tmp_path_factory, gaps, cuts):
    # Strictly rising watermarks; before run k the source holds its first cut_k rows.
    times, t = [], BASE
    for g in gaps:
        t += dt.timedelta(seconds=g)
        times.append(t)
    rows = [(i, times[i]) for i in range(len(times))]
    spec = TableSpec("c", "s", "grow", "id", "m", "incr")
    work = tmp_path_factory.mktemp("grow")
    ledger = Ledger(spark, str(work / "ledger"))
    root = str(work / "landing")
    for k, cut in enumerate(sorted(cuts) + [len(rows)]):
        seen = spark.createDataFrame(rows, "id int, m timestamp_ntz").where(F.col("id") < cut)
        run = Run(str(uuid.uuid4()), BASE + dt.timedelta(days=k))
        load_table(spark, spec, FrameSource({"grow": seen}), root, ledger, run)
    landed = read_committed(spark, TableLayout.of(root, spec), ledger.rows(), spec.name)
    assert sorted((r.id, r.m) for r in landed.select("id", "m").collect()) == rows


@FAST
@given(marks=st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=1, max_size=25))
def test_replayed_cursor_never_falls(spark, marks):
    data = [
        ("c", "dbo", "t", "id", "m", None if m is None else BASE + dt.timedelta(hours=m), 1,
         BASE + dt.timedelta(days=i), "incr", "SUCCESS", f"r{i}", "/x", None)
        for i, m in enumerate(marks)
    ]
    ledger = spark.createDataFrame(
        data,
        "source_catalog string, source_schema string, source_table string, pk_columns string, "
        "watermark_column string, last_watermark_value timestamp_ntz, rows_loaded long, "
        "load_timestamp timestamp_ntz, load_type string, load_status string, run_id string, "
        "landing_path string, error_message string",
    )
    hist = sorted((r.load_timestamp, r.cursor_after) for r in cursor_history(ledger).collect())
    cursors = [c for _, c in hist]
    assert cursors == sorted(cursors)
    present = [m for m in marks if m is not None]
    if present:
        assert cursors[-1] == BASE + dt.timedelta(hours=max(present))
