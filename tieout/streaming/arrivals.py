"""Streaming jobs that ingest and monitor incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, count_if, expr

from tieout.functions.dates import is_late_arrival
from tieout.functions.totals import sum_money
from tieout.operators.columns import union_by_name, add_constant_columns
from tieout.operators.skew import join_aggregate
from tieout.schemas import FILE_KEYS, MEDICAL_INPUTS, SCOPE_KEYS
from tieout.session import run_concurrently
from tieout.sources.workbooks import (
    file_outcomes,
    scan_workbooks,
    spread_workbooks,
    worksheet_rows,
)
from tieout.streaming.feed import StreamingJob
from tieout.workspace import materialize


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse workbooks as they arrive, ingesting each file exactly once.

    Rows are written to `sheet_rows`, parsed files to `landed_files` and unreadable files to
    `quarantine`. Returns summary counts from those tables per scope and file kind.
    """
    job = StreamingJob(spark, data_dir, output_dir, files_per_batch)
    sheet_rows, landed_files, quarantine = map(
        job.table, ("sheet_rows", "landed_files", "quarantine")
    )

    def ingest_batch(workbooks: DataFrame, label: str) -> None:
        scanned = materialize(scan_workbooks(spread_workbooks(workbooks)))
        outcomes = file_outcomes(scanned)
        run_concurrently(
            spark,
            lambda: sheet_rows.append(worksheet_rows(scanned), label),
            lambda: quarantine.append(
                outcomes.filter("problem IS NOT NULL").drop("sheets"), label
            ),
            lambda: landed_files.append(
                outcomes.filter("problem IS NULL").drop("problem"), label
            ),
        )

    files = job.drain(job.read("inbox_workbooks"), ingest_batch, landed_files)
    return (
        union_by_name(files, quarantine.read(), sheet_rows.read())
        .groupBy(*SCOPE_KEYS, "file_kind")
        .agg(
            expr("count_if(row_no IS NULL) AS files"),
            count("problem").alias("unreadable"),
            count("row_no").alias("sheet_rows"),
            expr(
                "sum(IF(cells IS NULL, 0, size(array_compact(cells)))) AS filled_cells"
            ),
        )
    )


def stream_close_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track when each medical reconciliation has all four inputs, and count later files.

    The `status` table records when a scope became ready and which input arrived last. Files
    received after that point require a rerun.
    """
    job = StreamingJob(spark, data_dir, output_dir, files_per_batch)
    inputs = (
        add_constant_columns(
            job.read(name).select(*FILE_KEYS, "received_at"), input=name
        )
        for name in MEDICAL_INPUTS
    )
    return job.refresh(
        union_by_name(*inputs), "status", SCOPE_KEYS, _file_arrivals, _scope_readiness
    )


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track payroll data that arrives after its month has closed, by week starting on Monday.

    The `weeks` table has one row per employer and week of receipt, with the oldest month affected.
    """
    job = StreamingJob(spark, data_dir, output_dir, files_per_batch)
    keys = ("employer_id", "week_start")
    week_start = expr("date_sub(date(received_at), weekday(date(received_at)))")
    weekly_totals = (
        job.read("payroll_deductions")
        .withColumns({"week_start": week_start, "is_late": is_late_arrival()})
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_if("is_late").alias("late_rows"),
            sum_money("payroll_total", "is_late").alias("late_total"),
            expr("min(IF(is_late, bill_month, NULL)) AS oldest_late_month"),
        )
    )
    return job.upsert(weekly_totals, "weeks", keys)


def _file_arrivals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*FILE_KEYS, "input").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )


def _scope_readiness(arrivals: DataFrame) -> DataFrame:
    inputs = sorted(MEDICAL_INPUTS)
    last_input_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in inputs)
    scopes = (
        arrivals.groupBy(*SCOPE_KEYS)
        .agg(
            *(
                expr(f"min(IF(input = '{name}', first_at, NULL)) AS {name}")
                for name in inputs
            )
        )
        .withColumn("seen", array_compact(array(*inputs)))
        .selectExpr(
            *SCOPE_KEYS,
            "size(seen) AS inputs_seen",
            f"IF(inputs_seen = {len(inputs)}, array_max(seen), NULL) AS ready_at",
            f"CASE ready_at {last_input_cases} END AS waited_for",
        )
    )
    later_file_count = (
        "count(DISTINCT input, IF(last_at > ready_at, source_file, NULL))"
    )
    return (
        join_aggregate(arrivals, scopes, SCOPE_KEYS)
        .groupBy(*scopes.columns)
        .agg(expr(f"IF(ready_at IS NULL, NULL, {later_file_count}) AS later_files"))
    )
