"""Readers for landed Parquet tables, directories of files and XLSX workbooks."""
