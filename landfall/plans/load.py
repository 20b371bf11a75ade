"""Landing runs: one table, or a list of tables sharing a root and a ledger.

One run, in order:

1. Check the spec (an invalid spec raises here and logs nothing).
2. Make sure the ledger exists; for an incremental load, look up the cursor.
3. Scan → incremental filter (strictly above the cursor, at most ``until``)
   → audit columns → one Parquet write to the run's staging folder, which
   also observes the row count and the largest watermark.  No cache, no
   shuffle: the load path is a single scan-filter-project-write stage.
4. An empty batch is discarded: no folder, no manifest.  Otherwise the
   manifest is added and the folder is published by rename.  A snapshot is
   replaced by setting the old one aside first and putting it back if
   anything fails before the ledger row is written.
5. The SUCCESS ledger row is appended; this is the commit point that moves
   the cursor.  On any error a FAILED row (NULL mark) is appended instead and
   the original error is raised again.
"""

from __future__ import annotations

import datetime as _dt
import threading
import time
import uuid
import warnings
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import (
    FAILED,
    FULL,
    INCR,
    LEDGER_SCHEMA,
    SUCCESS,
    InvalidSpec,
    Run,
    TableSpec,
)
from landfall.operators.landing import since, with_audit
from landfall.plans import storage
from landfall.plans.landing import (
    TableLayout,
    manifest_record,
    observed_write,
    recover_snapshot,
    write_manifest,
)
from landfall.plans.ledger import Ledger
from landfall.sources.tables import TableSource


@dataclass
class RunOutcome:
    """What a run did, as its ledger row plus the facts behind it."""

    record: dict
    previous_mark: _dt.datetime | None = None
    published: str | None = None

    @property
    def rows_loaded(self) -> int:
        return self.record["rows_loaded"]


class TimeLimitExceeded(RuntimeError):
    """A run that was given up because it took too long."""


class Settlement:
    """Who writes a run's ledger row: the run, or whoever has given it up; the first to take it."""

    def __init__(self):
        self._lock = threading.Lock()
        self.taken = False

    def take(self) -> bool:
        with self._lock:
            first, self.taken = not self.taken, True
            return first


def ledger_record(
    spec: TableSpec,
    run: Run,
    status: str,
    rows: int,
    mark: _dt.datetime | None,
    landing_path: str,
    error: str | None = None,
) -> dict:
    return {
        "source_catalog": spec.source_catalog,
        "source_schema": spec.source_schema,
        "source_table": spec.source_table,
        "pk_columns": spec.pk_columns,
        "watermark_column": spec.watermark,
        "last_watermark_value": mark,
        "rows_loaded": int(rows),
        "load_timestamp": run.load_ts,
        "load_type": spec.load_type,
        "load_status": status,
        "run_id": run.run_id,
        "landing_path": landing_path,
        "error_message": error,
    }


def records_frame(spark: SparkSession, records: Sequence[Mapping]) -> DataFrame:
    """Ledger rows as a DataFrame with the fixed ledger schema."""
    rows = [tuple(r.get(f.name) for f in LEDGER_SCHEMA.fields) for r in records]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def load_table(
    spark: SparkSession,
    spec: TableSpec,
    source: TableSource,
    root: str,
    ledger: Ledger,
    run: Run | None = None,
    until: _dt.datetime | None = None,
    pre_commit: Callable[[RunOutcome], None] | None = None,
    use_cursor: bool = True,
    cursor: Callable[[], _dt.datetime | None] | None = None,
    settlement: Settlement | None = None,
) -> RunOutcome:
    """Land one table once and log the run; raises (after logging) if the run fails.

    ``until`` optionally bounds the watermark from above so a run can stay
    behind rows that are still being written.  ``pre_commit`` is called after
    the data is published and before the SUCCESS row; raising from it fails
    the run (a data-quality gate, for instance).  ``use_cursor=False`` lands
    every row the source gives (a stream's micro-batch is already new rows);
    the mark is still the largest landed value.  ``cursor`` gives the mark to
    resume from in place of the ledger's.  A bounded first run that finds only
    rows without a mark takes ``until`` as its mark, so they land once.  If
    somebody else takes the ``settlement`` first, the run lands and logs nothing.
    """
    spec.validate()
    settlement = settlement or Settlement()
    run = run or Run()
    layout = TableLayout.of(root, spec)
    target = layout.target(spec, run)
    ledger.ensure()

    rows = 0
    last_mark = None
    staging = f"{layout.staging(run)}-{uuid.uuid4().hex[:8]}"
    aside = None
    published = None
    committing = False
    try:
        slices = spec.slices()
        if spec.load_type == FULL:
            recover_snapshot(spark, layout)
        df = source.read(spark, spec.name, spec.key_columns, slices)
        if spec.load_type == INCR and use_cursor:
            last_mark = cursor() if cursor else ledger.cursor(spec.name)
        df = since(df, spec.watermark, last_mark, until)
        df = with_audit(df, spec, run)
        stats = observed_write(df, staging, spec.watermark)
        rows = stats.rows
        new_mark = stats.max_mark if stats.max_mark is not None else last_mark
        if new_mark is None and rows and spec.watermark:
            new_mark = until
        if rows == 0:
            storage.remove_own(spark, staging)
        else:
            write_manifest(
                spark, staging, manifest_record(spec, run, rows, last_mark, new_mark, target)
            )
            if settlement.taken:
                raise TimeLimitExceeded("given up before its rows were published")
            if spec.load_type == FULL and storage.exists(spark, layout.snapshot_path):
                aside = layout.aside(run)
                storage.rename(spark, layout.snapshot_path, aside)
            elif spec.load_type == INCR and storage.exists(spark, target):
                # Output of an earlier attempt with this run id that never committed.
                storage.rename(spark, target, layout.quarantine(f"{run.run_id}-{uuid.uuid4().hex[:8]}"))
            storage.rename(spark, staging, target)
            published = target
        record = ledger_record(spec, run, SUCCESS, rows, new_mark, target)
        outcome = RunOutcome(record, last_mark, published)
        if pre_commit is not None:
            pre_commit(outcome)
        if not settlement.take():
            raise TimeLimitExceeded("given up before it was logged")
        committing = True
        ledger.append([record])
    except Exception as exc:
        if committing and _committed(ledger, run):
            # The SUCCESS row was written after all: the run stands, nothing is undone.
            raise
        _roll_back(spark, layout, staging, published, aside, run)
        if not committing and not settlement.take():
            raise
        failed = ledger_record(
            spec, run, FAILED, rows, None, target, f"{type(exc).__name__}: {exc}"
        )
        try:
            ledger.append([failed])
        except Exception as log_error:
            raise exc from log_error
        raise
    if aside is not None:
        try:
            storage.rename(spark, aside, layout.replaced(run))
        except Exception as exc:
            # The run is committed; a snapshot left aside is never read while the new one exists.
            warnings.warn(f"replaced snapshot left at {aside}: {exc}")
    return outcome


def _committed(ledger: Ledger, run: Run) -> bool:
    """Whether the ledger holds a SUCCESS row for this run."""
    try:
        rows = ledger.rows().where((F.col("run_id") == run.run_id) & (F.col("load_status") == SUCCESS))
        return not rows.isEmpty()
    except Exception:
        return False


def _roll_back(spark, layout, staging, published, aside, run) -> None:
    """Undo what a failed run published; keep the previous snapshot readable."""
    try:
        storage.remove_own(spark, staging)
        if published is not None:
            storage.remove_own(spark, published)
        if aside is not None and not storage.exists(spark, layout.snapshot_path):
            storage.rename(spark, aside, layout.snapshot_path)
    except Exception:
        # The committed-only readers and the next run's recovery cover what is left.
        pass


def load_within(
    spark: SparkSession, spec: TableSpec, source: TableSource, root: str, ledger: Ledger, run: Run,
    seconds: float, **options,
) -> RunOutcome:
    """``load_table``, given up after ``seconds``.

    The run's Spark jobs are cancelled and a FAILED row is logged in its place.
    A source that hangs where Spark can't interrupt it keeps its thread, but
    whatever it delivers later is thrown away.
    """
    settlement, label, results, errors = Settlement(), f"landfall-{uuid.uuid4().hex}", [], []
    context = spark.sparkContext

    def work():
        context.addJobTag(label)
        context.setInterruptOnCancel(True)
        try:
            results.append(load_table(spark, spec, source, root, ledger, run, settlement=settlement, **options))
        except Exception as exc:
            errors.append(exc)

    thread = InheritableThread(target=work, daemon=True)
    thread.start()
    thread.join(seconds)
    if thread.is_alive() and settlement.take():
        for _ in range(10):
            context.cancelJobsWithTag(label)
            thread.join(1)
            if not thread.is_alive():
                break
        error = TimeLimitExceeded(f"no result within {seconds:g} seconds")
        target = TableLayout.of(root, spec).target(spec, run)
        ledger.append([ledger_record(spec, run, FAILED, 0, None, target, f"{type(error).__name__}: {error}")])
        raise error
    thread.join()
    if errors:
        raise errors[0]
    return results[0]


@dataclass
class SpecOutcome:
    """How one spec of a table list fared."""

    spec: TableSpec
    accepted: bool
    loaded: bool = False
    rows_loaded: int | None = None
    records: list[dict] = field(default_factory=list)
    error: str | None = None


def refused_specs(specs: Sequence[TableSpec]) -> dict[int, str]:
    """Index → reason for every spec that must not run.

    Invalid specs, and specs whose schema and table name another catalog
    also uses: the landing path omits the catalog, so both would write the
    same folders.
    """
    catalogs: dict[tuple, set] = {}
    for s in specs:
        catalogs.setdefault((s.source_schema, s.source_table), set()).add(s.source_catalog)
    out = {}
    for i, s in enumerate(specs):
        problems = s.problems()
        if len(catalogs[(s.source_schema, s.source_table)]) > 1:
            problems.append("another catalog lands into the same folder")
        if problems:
            out[i] = "; ".join(problems)
    return out


def load_tables(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    source: TableSource,
    root: str,
    ledger: Ledger,
    max_parallel: int = 2,
    retries: int = 0,
    clock: Callable[[], Run] | None = None,
    compact_over: int = 256,
    pause: float = 60.0,
    time_limit: float | Callable[[TableSpec], float] = 7200.0,
) -> list[SpecOutcome]:
    """Land every spec into one root and one ledger, isolating failures.

    Up to ``max_parallel`` tables run at once on the one session (two specs of
    one table run one after the other, each from the cursor that the table had
    before the first, so neither changes what the other lands); a failed
    table is retried up to ``retries`` times after a ``pause`` in seconds, each
    attempt with a new run id.  A run that takes longer than ``time_limit`` seconds
    (or what that function says for its spec) is given up and not retried.
    Refused specs run nothing and log nothing.  Afterwards the ledger is
    compacted if more than ``compact_over`` append folders have piled up.
    Returns one outcome per spec, in input order.
    """
    refused = refused_specs(specs)
    ledger.ensure()
    outcomes: list[SpecOutcome | None] = [None] * len(specs)
    for i, reason in refused.items():
        outcomes[i] = SpecOutcome(specs[i], accepted=False, error=reason)

    def attempt(i: int, cursor: Callable[[], _dt.datetime | None] | None) -> SpecOutcome:
        spec = specs[i]
        result, error = SpecOutcome(spec, accepted=True), None
        limit = time_limit(spec) if callable(time_limit) else time_limit
        for number in range(retries + 1):
            if isinstance(error, TimeLimitExceeded):
                break
            if number:
                time.sleep(pause)
            run = clock() if clock else Run()
            try:
                done = load_within(spark, spec, source, root, ledger, run, limit, cursor=cursor)
            except InvalidSpec:
                raise
            except Exception as exc:
                error = exc
                result.records.append(_last_failure(spec, run, exc))
                result.error = f"{type(exc).__name__}: {exc}"
                result.rows_loaded = 0
                continue
            result.records.append(done.record)
            result.loaded = True
            result.rows_loaded = done.rows_loaded
            result.error = None
            break
        return result

    # Runs of one table never overlap: specs naming the same table run one
    # after another, in list order.
    groups: dict[str, list[int]] = {}
    for i in range(len(specs)):
        if i not in refused:
            groups.setdefault(specs[i].name.dotted, []).append(i)

    def attempt_group(indices: list[int]) -> list[tuple[int, SpecOutcome]]:
        if len(indices) == 1:
            return [(indices[0], attempt(indices[0], None))]
        start = ledger.cursor(specs[indices[0]].name)
        return [(i, attempt(i, lambda: start)) for i in indices]

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        for done in pool.map(attempt_group, groups.values()):
            for i, res in done:
                outcomes[i] = res
    ledger.compact_if_over(compact_over)
    return [o for o in outcomes if o is not None]


def _last_failure(spec: TableSpec, run: Run, exc: Exception) -> dict:
    return {
        "run_id": run.run_id,
        "load_status": FAILED,
        "error_message": f"{type(exc).__name__}: {exc}",
    }
