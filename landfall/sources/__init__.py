"""Source tables: by catalog name, from a Parquet folder, or over JDBC in slices."""
from landfall.sources.tables import (
    CatalogSource,
    FrameSource,
    ParquetFolderSource,
    SourceNotFound,
    TableSource,
    read_table,
)

__all__ = [
    "CatalogSource",
    "FrameSource",
    "ParquetFolderSource",
    "SourceNotFound",
    "TableSource",
    "read_table",
]
