"""Reading stored tables, parsing catalog deliveries, and storing job outputs."""

from trafficlens.sources.delimited import load_delimited, load_delimited_lines
from trafficlens.sources.store import TableStore, table_statistics, work_dir
from trafficlens.sources.tables import read_feeds, read_table, stream_table

__all__ = [
    "TableStore",
    "load_delimited",
    "load_delimited_lines",
    "read_feeds",
    "read_table",
    "stream_table",
    "table_statistics",
    "work_dir",
]
