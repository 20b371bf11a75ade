"""Where source tables come from.

A source resolves a three-part name to a DataFrame.  Every read returns the
rows and columns as stored: nothing is cast, renamed or dropped, so types such
as decimals, binary, arrays and structs pass through untouched.

* ``CatalogSource`` reads through the session's catalogs by quoted name, so a
  catalog configured over JDBC (``JDBCTableCatalog``) or any other connector
  works unchanged.
* ``ParquetFolderSource`` stands a folder of Parquet tables in for a source
  database, with a map from source names to table folders.
* ``FrameSource`` serves DataFrames the caller already holds.
* ``JdbcSource`` (in ``landfall.sources.jdbc``) reads in hash slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from landfall.model import TableName


class SourceNotFound(LookupError):
    """The source holds no table of that name."""


class TableSource:
    """Resolves a source table; ``slices`` is the requested read parallelism."""

    def read(self, spark: SparkSession, name: TableName, keys: list[str], slices: int) -> DataFrame:
        raise NotImplementedError


@dataclass
class CatalogSource(TableSource):
    """Reads ``catalog.schema.table`` through the session's catalogs."""

    def read(self, spark, name, keys, slices):
        return read_table(spark, name)


def read_table(spark: SparkSession, name: TableName) -> DataFrame:
    """Every row and column of a table, by its backtick-quoted three-part name."""
    return spark.read.table(name.quoted)


@dataclass
class ParquetFolderSource(TableSource):
    """A folder of Parquet tables standing in for one source database.

    ``tables`` maps a source table name to its folder or file name under
    ``root``; a name that is not mapped does not exist.  ``catalog`` and
    ``schema``, when given, must match the requested name.
    """

    root: str
    tables: Mapping[str, str]
    catalog: str | None = None
    schema: str | None = None

    def path_of(self, name: TableName) -> str:
        if self.catalog is not None and name.catalog != self.catalog:
            raise SourceNotFound(f"no catalog {name.catalog!r}")
        if self.schema is not None and name.schema != self.schema:
            raise SourceNotFound(f"no table {name.dotted!r}")
        if name.table not in self.tables:
            raise SourceNotFound(f"no table {name.dotted!r}")
        return f"{self.root.rstrip('/')}/{self.tables[name.table]}"

    def read(self, spark, name, keys, slices):
        return spark.read.parquet(self.path_of(name))


@dataclass
class FrameSource(TableSource):
    """Serves DataFrames (or factories of them) by source table name."""

    frames: Mapping[str, DataFrame | Callable[[], DataFrame]] = field(default_factory=dict)

    def read(self, spark, name, keys, slices):
        for key in (name.dotted, name.table):
            if key in self.frames:
                value = self.frames[key]
                return value() if callable(value) else value
        raise SourceNotFound(f"no table {name.dotted!r}")
