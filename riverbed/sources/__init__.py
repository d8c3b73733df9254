"""Readers: JSON-lines and CSV text from files or from a table of landed lines."""
from riverbed.sources.csv_text import csv_from_lines, scan_csv_folder, CSV_OPTIONS
from riverbed.sources.files import scan_json, scan_json_any_case, text_lines, register_json_table

__all__ = [
    
    "csv_from_lines", "scan_csv_folder", "CSV_OPTIONS",
    "scan_json", "scan_json_any_case", "text_lines", "register_json_table",
]
