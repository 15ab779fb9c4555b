"""Sources and sinks: table folders, feed CSVs, the partitioned lake and warehouse tables."""

from reelhouse.sources.catalog import read_table
from reelhouse.sources.csv_files import write_csv, read_csv_typed, read_csv_inferred

__all__ = [
    "read_table",
    "write_csv",
    "read_csv_typed",
    "read_csv_inferred",
]
