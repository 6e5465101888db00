"""Data quality checks on the raw input files, before they are merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sequence,
    struct,
)

from tieout.functions.codes import map_codes
from tieout.functions.text import (
    ascii_lower,
    clean_identifier,
    is_ssn,
    to_sql_literals,
    strip_text,
)
from tieout.functions.totals import weighted_count, sum_money
from tieout.operators.columns import (
    MISSING_TOKENS,
    nullify_missing_tokens,
    drop_null_rows,
    union_by_name,
    add_constant_columns,
)
from tieout.operators.skew import find_skewed_keys, make_repartitioner
from tieout.plans.loads.extracts import PAYROLL_COLUMNS
from tieout.profiles import DEFAULT_PROFILES, TIERS, Profiles, benefit_codes
from tieout.schemas import (
    DATA_COLUMNS,
    FILE_KEYS,
    HR_EXTRACTS,
    LANDING_TABLES,
    MONEY_TYPE,
    SCOPE_KEYS,
)
from tieout.sinks.versioned import publish
from tieout.sources.tables import Data, open_tables
from tieout.workspace import new_temp_path


def unmapped_code_report(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """List the codes and tiers dropped by exact matching, with suggested corrections.

    `likely_value` is the known value that differs only in case or padding, if there is one.
    """
    tables = open_tables(spark, data)
    # Columns that the loads filter or map by exact value, as (table, column, known values).
    coded_fields = (
        (
            "payroll_deductions",
            "deduction_benefit_code",
            tuple(benefit_codes(*profiles.all)),
        ),
        ("benefit_census", "benefit_option", TIERS),
        ("medical_invoice", "contract_type", tuple(profiles.medical.tier_codes)),
    )

    def find_unmapped_values(
        table: str, field: str, known_values: Sequence[str]
    ) -> DataFrame:
        likely_value = map_codes(
            ascii_lower(strip_text(field)),
            {code.lower(): code for code in known_values},
        )
        return (
            tables[table]
            .filter(
                f"{field} NOT IN ({to_sql_literals((*known_values, *MISSING_TOKENS))})"
            )
            .withColumn("likely_value", likely_value)
            .selectExpr(
                *SCOPE_KEYS,
                f"'{field}' AS field",
                f"{field} AS raw_value",
                "likely_value",
            )
        )

    return (
        union_by_name(
            *(find_unmapped_values(*field_spec) for field_spec in coded_fields)
        )
        .groupBy("field", "raw_value", "likely_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("employer_id").alias("employer_count"),
            F.min("bill_month").alias("first_month"),
            F.max("bill_month").alias("last_month"),
        )
        .selectExpr("* EXCEPT (likely_value)", "likely_value")
    )


def payroll_row_validation(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Report payroll rows with invalid join keys or totals, by file and row number.

    The full rows are written to the `quarantine` table. The result contains only their locations
    and validation flags, so it can be shared without disclosing an SSN.
    """
    flags = {
        "no_number": coalesce(strip_text("employee_number") == "", lit(True)),
        "bad_ssn": coalesce(~is_ssn(clean_identifier("ssn", " ")), lit(True)),
        "no_code": expr("deduction_benefit_code IS NULL"),
        "no_total": expr("payroll_total IS NULL"),
        "bad_sum": expr("(employee_amount + employer_amount != payroll_total) IS TRUE"),
    }
    payroll = nullify_missing_tokens(
        open_tables(spark, data)["payroll_deductions"], PAYROLL_COLUMNS
    )
    output_dir = output_dir or new_temp_path(spark, "payroll-validation")
    invalid_rows = publish(
        payroll.withColumns(flags).filter(" OR ".join(flags)),
        f"{output_dir}/quarantine",
    )
    return invalid_rows.select(*FILE_KEYS, "row_no", *flags)


def extract_column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the string columns of the HR extracts by month to detect broken exports.

    Computes exact counts of nulls, missing-value tokens, padded values and distinct values, plus
    the maximum length, for each column over the raw rows of all employers.
    """
    tables = open_tables(spark, data)
    group_keys = ("table_name", "bill_month", "column_name")

    def unpivot_string_columns(table: str) -> DataFrame:
        string_columns = [
            name for name, dtype in DATA_COLUMNS[table].items() if dtype == "string"
        ]
        unpivoted = tables[table].unpivot(
            "bill_month", string_columns, "column_name", "value"
        )
        return add_constant_columns(unpivoted, table_name=table)

    value_counts = (
        union_by_name(*map(unpivot_string_columns, HR_EXTRACTS))
        .groupBy(*group_keys, "value")
        .agg(count("*").alias("copies"))
        .withColumn(
            "is_real", expr(f"value NOT IN ({to_sql_literals(MISSING_TOKENS)})")
        )
        .withColumn("trimmed", strip_text("value"))
    )
    return value_counts.groupBy(*group_keys).agg(
        weighted_count().alias("row_count"),
        weighted_count("value IS NULL").alias("null_count"),
        weighted_count("NOT is_real").alias("token_count"),
        weighted_count("is_real AND value != trimmed").alias("padded_count"),
        count_if("is_real").alias("distinct_count"),
        expr("max(IF(is_real, length(value), NULL)) AS max_length"),
    )


def missing_input_report(spark: SparkSession, data: Data) -> DataFrame:
    """List missing extracts and invoices, which would otherwise look like a month of audit issues.

    Every input that an employer has ever delivered is expected in each month from the employer's
    first month to its last.
    """
    tables = open_tables(spark, data)
    employer_window = Window.partitionBy("employer_id")
    inputs = (
        add_constant_columns(tables[name].select(*SCOPE_KEYS), table_name=name)
        for name in LANDING_TABLES.values()
    )
    histories = (
        union_by_name(*inputs)
        .groupBy(*SCOPE_KEYS, "table_name")
        .count()
        .groupBy("employer_id", "table_name")
        .agg(collect_list(struct("bill_month", "count")).alias("deliveries"))
    )
    first_month = F.min(array_min("deliveries.bill_month")).over(employer_window)
    last_month = F.max(array_max("deliveries.bill_month")).over(employer_window)
    return (
        histories.withColumn(
            "calendar", sequence(first_month, last_month, expr("INTERVAL 1 MONTH"))
        )
        .selectExpr("*", "explode(calendar) AS due")
        .selectExpr(
            "*", "array_max(filter(deliveries, d -> d.bill_month <= due)) AS latest"
        )
        .filter("latest.bill_month IS DISTINCT FROM due")
        .selectExpr(
            "employer_id",
            "due AS bill_month",
            "table_name",
            "latest.bill_month AS last_delivered",
            "latest.count AS last_row_count",
        )
    )


def resent_payroll_diff(spark: SparkSession, data: Data) -> DataFrame:
    """Find deductions whose amount changed in a resent file, since the merge keeps both versions.

    A deduction is keyed by scope, employee number and benefit code. Its totals in the earliest and
    latest files received are compared.
    """
    deduction_keys = ("employee_number", "deduction_benefit_code")
    payroll = nullify_missing_tokens(
        open_tables(spark, data)["payroll_deductions"], deduction_keys
    )
    employee_keys = [*SCOPE_KEYS, "employee_number"]
    trimmed_number = strip_text("employee_number")
    valid_rows = drop_null_rows(payroll, *deduction_keys).withColumn(
        "employee_number", trimmed_number
    )
    repartition = make_repartitioner(
        payroll, crowded=find_skewed_keys(employee_keys, valid_rows) is not None
    )
    versions = (
        repartition(valid_rows, employee_keys)
        .groupBy(*FILE_KEYS, *deduction_keys)
        .agg(
            F.min("received_at").alias("received_at"),
            sum_money("payroll_total").alias("total"),
        )
    )
    version = struct("received_at", "source_file", "total")
    deductions = versions.groupBy(*SCOPE_KEYS, *deduction_keys).agg(
        count("*").alias("versions"),
        F.min(version).alias("old"),
        F.max(version).alias("new"),
    )
    return deductions.filter("old.total != new.total").selectExpr(
        "* EXCEPT (old, new)",
        "old.source_file AS first_file",
        "new.source_file AS last_file",
        "old.total AS first_total",
        "new.total AS last_total",
        f"CAST(new.total - old.total AS {MONEY_TYPE}) AS difference",
    )
