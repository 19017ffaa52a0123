"""Contract-bound sources and sinks: Parquet and CSV sources, staged CSV
tables and JDBC targets."""

from mercato.sources.tables import (
    SourceError,
    bind_to_schema,
    read_source,
    read_sources,
    source_shapes,
)
from mercato.sources.csv import read_csv, reload_staged, write_csv

__all__ = [
    "SourceError",
    "bind_to_schema",
    "read_csv",
    "read_source",
    "read_sources",
    "reload_staged",
    "source_shapes",
    "write_csv",
]
