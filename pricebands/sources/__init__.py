"""Readers and writers: declared table schemas, Parquet and CSV scans, the CSV report sink."""

from pricebands.sources.tables import SCHEMAS, BandInputs, read_inputs, read_table, table_path
from pricebands.sources.csv import read_listings_csv, write_report_csv, write_listings_csv

__all__ = [
    "SCHEMAS",
    "BandInputs",
    "read_inputs",
    "read_listings_csv",
    "read_table",
    "table_path",
    "write_listings_csv",
    "write_report_csv",
]
