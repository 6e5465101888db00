"""Discover inbox workbooks and parse them into worksheet rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.text import to_sql_literals
from tieout.schemas import FILE_KEYS, SHEET_KEYS
from tieout.sinks.versioned import publish
from tieout.sources.tables import Data, Tables, open_tables
from tieout.sources.workbooks import (
    WorkbookFiles,
    file_outcomes,
    scan_workbooks,
    spread_workbooks,
    worksheet_rows,
)
from tieout.workspace import new_temp_path, materialize

_log = logging.getLogger(__name__)


def workbook_scan(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Parse XLSX files into raw worksheet rows, preserving the source file, sheet and row number.

    Rows are written to the `sheet_rows` table. Empty, corrupt and encrypted files do not fail the
    job and are listed in `unreadable_files`. Files outside a scope directory go to `stray_files`.
    """
    output_dir = output_dir or new_temp_path(spark, "scan")
    scanned = materialize(
        scan_inbox(open_tables(spark, data), pattern, report_dir=output_dir)
    )
    unreadable = (
        file_outcomes(scanned)
        .filter("problem IS NOT NULL")
        .select(*FILE_KEYS, "problem")
    )
    publish(unreadable, f"{output_dir}/unreadable_files")
    rows = worksheet_rows(scanned).select(*SHEET_KEYS, "row_no", "cells")
    return publish(rows, f"{output_dir}/sheet_rows")


def scan_inbox(
    tables: Tables,
    pattern: str | None = None,
    kinds: Sequence[str] = (),
    report_dir: str | None = None,
) -> DataFrame:
    """Scan files matching `pattern`, or the `inbox_workbooks` table if no pattern is given."""

    def filter_by_kind(files: DataFrame) -> DataFrame:
        return (
            files.filter(f"file_kind IN ({to_sql_literals(kinds)})") if kinds else files
        )

    if not pattern:
        return scan_workbooks(
            spread_workbooks(filter_by_kind(tables["inbox_workbooks"]))
        )
    files = WorkbookFiles(tables.spark, pattern)
    report_unrecognized_files(files, report_dir)
    return scan_workbooks(files.read(filter_by_kind(tables.chosen(files.placed))))


def report_unrecognized_files(files: WorkbookFiles, report_dir: str | None) -> None:
    """Warn about files with no scope or kind; list them in `stray_files` if `report_dir` is set."""
    if count := files.stray.count():
        _log.warning("%d files have no scope or kind, and are left out", count)
    if report_dir:
        publish(files.stray, f"{report_dir}/stray_files")
