"""Load parsed workbooks into landing tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    lit,
    size,
    split,
)

from tieout.functions.text import string_array_literal
from tieout.operators.columns import (
    apply_schema,
    nullify_missing_tokens,
    union_by_name,
    add_constant_columns,
)
from tieout.operators.copies import expand_copies, fingerprint_rows, merge_extracts
from tieout.operators.grid import normalize_headers, promote_header
from tieout.plans.intake.scanning import scan_inbox
from tieout.plans.intake.validation import validate_workbooks
from tieout.schemas import (
    DATA_COLUMNS,
    FILE_KEYS,
    FLAT_FILE_SCHEMAS,
    LANDING_TABLES,
    SCOPE_KEYS,
    SHEET_KEYS,
    TABLE_SCHEMAS,
)
from tieout.session import run_concurrently
from tieout.sinks.versioned import VersionedTable, publish
from tieout.sources.folders import match_files, read_files
from tieout.sources.tables import Data, Tables, open_tables
from tieout.sources.workbooks import file_outcomes, scan_workbooks, worksheet_rows
from tieout.workspace import new_temp_path, materialize

_CROSSWALK_COLUMNS = tuple(FLAT_FILE_SCHEMAS["crosswalk"])


def payroll_workbook_upsert(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Upsert new payroll workbooks into a copy of the payroll table and return that table.

    A redelivered file atomically replaces all of its previous rows. Files that fail validation
    are skipped and listed in the `skipped_files` table.
    """
    output_dir = output_dir or new_temp_path(spark, "payroll")
    landed = land_workbooks(open_tables(spark, data), ["payroll"], output_dir, pattern)
    return landed["payroll_deductions"]


def inbox_landing(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Load inbox workbooks of all six kinds and return file and row counts per scope and table.

    Each kind is upserted as in `payroll_workbook_upsert`.
    """
    output_dir = output_dir or new_temp_path(spark, "landing")
    landed = land_workbooks(
        open_tables(spark, data), list(LANDING_TABLES), output_dir, pattern
    )
    table_dfs = (
        add_constant_columns(landed[name].select(*FILE_KEYS), table_name=name)
        for name in LANDING_TABLES.values()
    )
    return (
        union_by_name(*table_dfs)
        .groupBy(*SCOPE_KEYS, "table_name")
        .agg(
            count_distinct("source_file").alias("files"), count("*").alias("row_count")
        )
    )


def land_workbooks(
    tables: Tables, kinds: Sequence[str], output_dir: str, pattern: str | None = None
) -> Tables:
    """Upsert valid workbooks of the given kinds by file key and return the updated tables.

    Each table is stored under its name in `output_dir` and initialized from the one in `tables`.
    """
    scanned = materialize(scan_inbox(tables, pattern, kinds, output_dir))
    file_statuses = materialize(validate_workbooks(scanned))
    publish(file_statuses.filter("status != 'ok'"), f"{output_dir}/skipped_files")

    def upsert_table(kind: str) -> tuple[str, DataFrame]:
        table_name = LANDING_TABLES[kind]
        valid_files = file_statuses.filter(f"status = 'ok' AND file_kind = '{kind}'")
        updates = land_table(
            worksheet_rows(scanned).join(valid_files, list(FILE_KEYS), "semi"), kind
        )
        table = VersionedTable(tables.spark, f"{output_dir}/{table_name}", FILE_KEYS)
        if not table.exists():
            table.overwrite(tables[table_name])
        table.replace(updates, cleared=valid_files)
        return table_name, table.read()

    landed = run_concurrently(
        tables.spark, *(partial(upsert_table, kind) for kind in kinds)
    )
    return tables.replacing(**dict(landed))


def read_crosswalk(spark: SparkSession, pattern: str) -> DataFrame:
    """Read a `subscriber_crosswalk` table from workbooks in `<employer_id>` directories.

    The first row must contain the headers `Subscriber_Name` and `Employee_Number`. An unreadable
    workbook fails the job, since skipping it would leave all the employer's subscribers unmatched.
    """
    root, files = match_files(spark, pattern)
    path_parts = split(concat(lit(f"{root}/"), "path"), "/")
    metadata = {
        "employer_id": element_at(path_parts, -2).cast("bigint"),
        # A crosswalk applies to all months, so an employer's files share a single scope.
        "bill_month": lit(0),
        "source_file": col("path"),
    }
    scanned = materialize(
        scan_workbooks(read_files(files.withColumns(metadata), root, "xlsx"))
    )
    sheet = worksheet_rows(scanned).filter("sheet_no = 1")
    columns = _CROSSWALK_COLUMNS
    valid_files = header_rows(sheet).filter(
        size(array_except(string_array_literal(columns), "header")) == 0
    )
    if (
        invalid_file := file_outcomes(scanned)
        .join(valid_files, list(FILE_KEYS), "anti")
        .first()
    ):
        raise ValueError(f"{invalid_file.path} is not a readable crosswalk workbook")
    return land_crosswalk(sheet).drop("bill_month")


def land_crosswalk(grid: DataFrame) -> DataFrame:
    """Merge each scope's crosswalk workbooks, preserving leading zeros in employee numbers."""
    sheet = grid.filter("sheet_no = 1")
    columns = _CROSSWALK_COLUMNS
    entries = fingerprint_rows(
        nullify_missing_tokens(_promote_first_row(sheet, columns), columns), columns
    )
    return expand_copies(merge_extracts(entries, *columns))


def land_table(grid: DataFrame, kind: str) -> DataFrame:
    """Conform worksheet rows of the given file kind to the schema of their landing table."""
    table_name = LANDING_TABLES[kind]
    rows = grid.filter(f"file_kind = '{kind}'")
    if schema := DATA_COLUMNS.get(table_name):
        rows = apply_schema(
            _promote_first_row(rows.filter("sheet_no = 1"), list(schema)), schema
        )
    return rows.selectExpr(*TABLE_SCHEMAS[table_name])


def _promote_first_row(grid: DataFrame, columns: Sequence[str]) -> DataFrame:
    return promote_header(
        grid.filter("row_no > 1"),
        header_rows(grid),
        columns,
        string_array_literal(columns),
    )


def header_rows(grid: DataFrame) -> DataFrame:
    """Return each sheet's first row as a `header` array of normalized column names."""
    return grid.filter("row_no = 1").select(
        *SHEET_KEYS, normalize_headers("cells").alias("header")
    )
