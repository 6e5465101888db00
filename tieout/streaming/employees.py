"""Streaming job that maintains the latest record for each employee."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tieout.operators.columns import drop_null_rows
from tieout.plans.loads.extracts import clean_employees
from tieout.schemas import EMPLOYEE_KEYS
from tieout.streaming.feed import StreamingJob

_RECENCY_ORDER = ("bill_month", "received_at", "source_file", "row_no")
_RECORD_COLUMNS = (
    "ssn",
    "employee_name",
    "employment_status",
    "org_level_1_code",
    "org_level_2_code",
    "hourly_pay_rate",
    "termination_date",
)


def stream_employee_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each employee, handling late, duplicate and out-of-order files.

    Bill month takes precedence, so a late file for an old month never overwrites a newer record.
    """
    job = StreamingJob(spark, data_dir, output_dir, files_per_batch)
    latest_records = (
        drop_null_rows(clean_employees(job.read("employee_master")), "employee_number")
        .groupBy(*EMPLOYEE_KEYS)
        .agg(F.max(struct(*_RECENCY_ORDER, *_RECORD_COLUMNS)).alias("latest"))
        .select(*EMPLOYEE_KEYS, "latest.*")
        .drop("source_file", "row_no")
    )
    return job.upsert(latest_records, "employees", EMPLOYEE_KEYS)
