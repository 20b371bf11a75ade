"""Shared data model: table names, table specs, runs and the fixed schemas.

A *table spec* says how one source table is landed: its three-part name, the
key columns (recorded verbatim, used only to split reads), an optional
watermark column, the load type and the number of read slices.  A *run* is
one attempt to land one table; its id and start time appear in every landed
row, in the manifest and in the ledger row, so they are fixed up front.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Audit columns stamped on every landed row, in this order.
RUN_ID_COL = "_ingest_run_id"
LOAD_TS_COL = "_ingest_load_ts"
LOAD_TYPE_COL = "_ingest_load_type"
SOURCE_TABLE_COL = "_ingest_source_table"
AUDIT_COLUMNS = (RUN_ID_COL, LOAD_TS_COL, LOAD_TYPE_COL, SOURCE_TABLE_COL)

# Names the increment folder layout adds when the landing root is read back.
FOLDER_KEYS = ("load_type", "ingestion_date", "run_id")

FULL = "full"
INCR = "incr"
LOAD_TYPES = (FULL, INCR)

SUCCESS = "SUCCESS"
FAILED = "FAILED"

# The run ledger: one row per attempted run, every column nullable.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_catalog", T.StringType()),
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("pk_columns", T.StringType()),
        T.StructField("watermark_column", T.StringType()),
        T.StructField("last_watermark_value", T.TimestampNTZType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("load_timestamp", T.TimestampNTZType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("load_status", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("landing_path", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)
LEDGER_COLUMNS = tuple(f.name for f in LEDGER_SCHEMA.fields)

# The one-line JSON manifest written beside each landed, non-empty run.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_catalog", T.StringType()),
        T.StructField("source_schema", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("pk_columns", T.StringType()),
        T.StructField("watermark_column", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("last_watermark", T.StringType()),
        T.StructField("new_watermark", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("load_timestamp", T.StringType()),
        T.StructField("landing_path", T.StringType()),
    ]
)


class InvalidSpec(ValueError):
    """A table spec that must be refused before any source is read."""


@dataclass(frozen=True)
class TableName:
    catalog: str
    schema: str
    table: str

    @property
    def dotted(self) -> str:
        """catalog.schema.table, unquoted, as stamped on landed rows."""
        return f"{self.catalog}.{self.schema}.{self.table}"

    @property
    def quoted(self) -> str:
        """Backtick-quoted three-part name that resolves whatever the characters."""
        return ".".join(quote_identifier(p) for p in (self.catalog, self.schema, self.table))


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_key_list(pk_columns: str | None) -> list[str]:
    """Key column names from a comma list: parts trimmed, empty parts dropped."""
    if pk_columns is None:
        return []
    return [p.strip() for p in pk_columns.split(",") if p.strip()]


@dataclass(frozen=True)
class TableSpec:
    """How one source table is landed.

    ``pk_columns`` is kept verbatim for the ledger and manifest; ``key_columns``
    is the parsed list used to split reads.  ``num_partitions`` is kept as
    given (a job file passes text) and is parsed when the run starts, so a bad
    value fails that run instead of refusing the spec.
    """

    source_catalog: str
    source_schema: str
    source_table: str
    pk_columns: str
    watermark_column: str | None = None
    load_type: str = INCR
    num_partitions: int | str | None = 1

    @property
    def name(self) -> TableName:
        return TableName(self.source_catalog, self.source_schema, self.source_table)

    @property
    def key_columns(self) -> list[str]:
        return parse_key_list(self.pk_columns)

    @property
    def watermark(self) -> str | None:
        """The watermark column, with an empty name meaning none."""
        return self.watermark_column or None

    def problems(self) -> list[str]:
        out = []
        for f in ("source_catalog", "source_schema", "source_table", "pk_columns", "load_type"):
            if getattr(self, f) is None:
                out.append(f"{f} is required")
        if self.load_type not in LOAD_TYPES:
            out.append(f"load_type must be 'full' or 'incr', got {self.load_type!r}")
        if self.load_type == INCR and not self.watermark_column:
            out.append("watermark_column is required when load_type=incr")
        return out

    def validate(self) -> "TableSpec":
        problems = self.problems()
        if problems:
            raise InvalidSpec("; ".join(problems))
        return self

    def slices(self) -> int:
        """Number of read slices; NULL and numbers below 1 mean 1, anything but a whole number fails."""
        n = self.num_partitions
        if n is None:
            return 1
        if isinstance(n, bool):
            raise ValueError(f"num_partitions must be a whole number, got {n!r}")
        if isinstance(n, int):
            value = n
        else:
            text = str(n).strip()
            if not text.lstrip("-").isdigit():
                raise ValueError(f"num_partitions must be a whole number, got {n!r}")
            value = int(text)
        return max(1, value)


def utc_now() -> _dt.datetime:
    """Current UTC time without a zone, at microsecond precision."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """Identity of one run: its id and zone-less UTC start time."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    load_ts: _dt.datetime = field(default_factory=utc_now)

    @property
    def ingestion_date(self) -> str:
        return self.load_ts.strftime("%Y-%m-%d")

    @staticmethod
    def named(label: str, load_ts: _dt.datetime) -> "Run":
        """A reproducible run: the id is a name-based UUID of ``label``."""
        return Run(str(uuid.uuid5(uuid.NAMESPACE_URL, f"landfall:{label}")), load_ts)


def mark_text(value: _dt.datetime | None) -> str | None:
    """A watermark as manifest text: 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return None if value is None else str(value)
