"""Readers and writers: Parquet tables, headered CSV exports and report CSV folders."""

from roadlens.sources.tables import read_table, read_tables, stored
from roadlens.sources.csv import read_csv, read_csv_tables, write_csv, write_report_csv, read_report_csv

__all__ = [
    "read_table",
    "read_tables",
    "stored",
    "read_csv",
    "read_csv_tables",
    "write_csv",
    "write_report_csv",
    "read_report_csv",
]
