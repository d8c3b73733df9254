"""Writers: zone datasets, quoted CSV extracts and replace/append tables."""

from riverbed.sinks.files import write_json, write_parquet, write_csv_quoted, read_csv_text
from riverbed.sinks.tables import TableStore, conform_to

__all__ = ["write_json", "write_parquet", "write_csv_quoted", "read_csv_text", "TableStore", "conform_to"]
