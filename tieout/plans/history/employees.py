"""SCD Type 2 employee history, updated incrementally from files that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, max_by, row_number, struct

from tieout.operators.columns import drop_null_rows
from tieout.operators.skew import join_aggregate
from tieout.plans.loads.extracts import clean_employees
from tieout.schemas import EMPLOYEE_KEYS, FILE_KEYS
from tieout.sinks.versioned import VersionedTable, read_table
from tieout.sources.tables import Data, bill_months, delivered_files, open_tables
from tieout.workspace import new_temp_path, materialize

TRACKED_COLUMNS = (
    "employment_status",
    "job_code",
    "org_level_1_code",
    "org_level_2_code",
)
VERSION_KEYS = (*EMPLOYEE_KEYS, "version_no")


def employee_history_merge(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Update and return the history of each employee's status, job and org codes in `output_dir`.

    The first run backfills all but the latest month. Every run then merges the unprocessed files,
    whether new, late or redelivered, and writes only the versions that change. The result is the
    same as a full rebuild from all those files.
    """
    employees = clean_employees(open_tables(spark, data)["employee_master"])
    output_dir = output_dir or new_temp_path(spark, "employee-history")
    history = VersionedTable(spark, output_dir, VERSION_KEYS)
    merged_files = VersionedTable(spark, f"{output_dir}/merged_files", FILE_KEYS)
    if not merged_files.exists():
        backfill = employees.filter(col("bill_month").isin(bill_months(employees)[:-1]))
        backfill_rows = _tracked_rows(backfill, delivered_files(backfill))
        history.overwrite(build_history(monthly_states(backfill_rows)))
        merged_files.overwrite(backfill_rows)

    processed = merged_files.read().select(*FILE_KEYS, "delivery").distinct()
    new_rows = _tracked_rows(
        employees, delivered_files(employees).join(processed, processed.columns, "anti")
    )
    if not new_rows.isEmpty():
        _merge_files(history, merged_files.read(), new_rows)
        # Mark the files as processed last, so they are merged again if the run fails earlier.
        merged_files.replace(new_rows)
    return read_table(spark, output_dir)


def monthly_states(df: DataFrame) -> DataFrame:
    """Return the latest received tracked values per employee and month as a `state` struct."""
    arrival_order = struct("received_at", "source_file", "row_no")
    return (
        drop_null_rows(df, "employee_number")
        .groupBy(*EMPLOYEE_KEYS, "bill_month")
        .agg(max_by(struct(*TRACKED_COLUMNS), arrival_order).alias("state"))
    )


def build_history(states: DataFrame) -> DataFrame:
    """Build a version for each employee's first month and for each later change in state."""
    employee_window = Window.partitionBy(*EMPLOYEE_KEYS).orderBy("bill_month")
    with_previous = states.withColumn("before", lag("state").over(employee_window))
    return with_previous.filter("state IS DISTINCT FROM before").select(
        *EMPLOYEE_KEYS,
        row_number().over(employee_window).alias("version_no"),
        col("bill_month").alias("valid_from"),
        lead("bill_month").over(employee_window).alias("valid_to"),
        "state.*",
    )


def _tracked_rows(employees: DataFrame, files: DataFrame) -> DataFrame:
    projected = employees.select(
        *FILE_KEYS, "received_at", "row_no", "employee_number", *TRACKED_COLUMNS
    )
    return materialize(join_aggregate(projected, files, FILE_KEYS))


def _merge_files(
    history: VersionedTable, existing_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Rebuild the versions of every employee in the new files or in the files they replace."""
    files = new_rows.select(*FILE_KEYS).distinct()
    replaced_rows, retained_rows = (
        join_aggregate(existing_rows, files, FILE_KEYS, how) for how in ("semi", "anti")
    )
    affected_keys = (
        new_rows.unionByName(replaced_rows).select(*EMPLOYEE_KEYS).distinct()
    )
    affected_rows = join_aggregate(
        retained_rows, affected_keys, EMPLOYEE_KEYS, "semi"
    ).unionByName(new_rows)
    rebuilt = materialize(build_history(monthly_states(affected_rows)))
    stored = materialize(
        history.read()
        .join(affected_keys, list(EMPLOYEE_KEYS), "semi")
        .select(rebuilt.columns)
    )
    history.replace(
        rebuilt.subtract(stored),
        cleared=stored.join(rebuilt, list(VERSION_KEYS), "anti"),
    )
