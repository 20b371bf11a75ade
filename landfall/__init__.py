"""landfall: land relational tables as Parquet with Spark, fully or incrementally.

Each run reads one source table (through a Spark catalog, a Parquet folder or
JDBC in parallel hash slices), keeps only rows newer than the table's stored
high-water mark when loading incrementally, stamps every row with lineage
columns, publishes the batch as a snapshot or a new increment folder with a
JSON manifest beside it, and records the run in a shared ledger.  Readers and
reports on top of that layout build current-state tables, type-2 history,
reconciliations and ledger summaries, all as Spark jobs.
"""

from landfall.model import LEDGER_SCHEMA, InvalidSpec, Run, TableName, TableSpec

__all__ = ["LEDGER_SCHEMA", "InvalidSpec", "Run", "TableName", "TableSpec"]
