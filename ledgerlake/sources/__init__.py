"""Sources and sinks: raw feeds, curated Parquet, CSV exports and the catalog."""

from ledgerlake.sources.catalog import (
    create_or_replace_view,
    ensure_database,
    register_csv_table,
    register_parquet_table,
)
from ledgerlake.sources.readers import (
    read_positional_csv,
    read_raw_csv,
    read_raw_table,
    source_file_number,
)
from ledgerlake.sources.sinks import (
    read_csv,
    write_csv,
    write_feed_csv,
    write_parquet,
)

__all__ = [
    "create_or_replace_view",
    "ensure_database",
    "read_csv",
    "read_positional_csv",
    "read_raw_csv",
    "read_raw_table",
    "register_csv_table",
    "register_parquet_table",
    "source_file_number",
    "write_csv",
    "write_feed_csv",
    "write_parquet",
]
