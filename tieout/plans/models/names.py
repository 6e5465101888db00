"""Match new vision subscriber names to employees with a model trained on the manual crosswalk."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, trim, upper, when

from tieout.functions.text import strip_accents
from tieout.functions.verdicts import has_left
from tieout.operators.columns import drop_null_rows
from tieout.operators.evidence import fit_logistic_regression
from tieout.operators.skew import join_aggregate
from tieout.operators.spelling import find_fuzzy_matches
from tieout.plans.identity.crosswalk import deduplicate_by_name, trimmed_entries
from tieout.plans.loads.extracts import clean_employees
from tieout.plans.loads.vision import clean_vision_lines
from tieout.schemas import EMPLOYEE_KEYS, NAME
from tieout.session import run_concurrently
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import materialize

# The carrier may truncate given names to this many letters.
_MIN_GIVEN_NAME_LENGTH = 3

# `billed` and `staff` are the parsed subscriber and employee name structs.
_FEATURE_CONDITIONS = (
    "billed.surname = staff.surname",
    "levenshtein(billed.surname, staff.surname, 1) >= 0",
    "billed.given = staff.given",
    "startswith(staff.given, billed.given)",
    "levenshtein(billed.given, staff.given, 1) >= 0",
    "billed.surname = staff.surname OR startswith(staff.given, billed.given)",
    "sort_array(split(billed.letters, '')) = sort_array(split(staff.letters, ''))",
    "billed.initial IN ('', staff.initial)",
    "first_billed BETWEEN first_listed AND last_listed",
    "NOT has_namesakes",
)
# Tie-breaker for employees with the same name and score: months billed outside the employment
# period, then the distance between the endpoints of the billing and employment periods.
_MISMATCH_COST = """struct(
    greatest(months_between(first_listed, first_billed), 0)
        + greatest(months_between(last_billed, last_employed), 0),
    abs(months_between(first_listed, first_billed))
        + abs(months_between(last_billed, last_employed)))"""


def subscriber_match_model(
    spark: SparkSession,
    data: Data,
    from_month: dt.date = dt.date(2024, 1, 1),
    min_score: float = 0.1,
) -> DataFrame:
    """Match each name first billed in or after `from_month` to the most likely employee.

    Names may be truncated, reordered or misspelled. Feature weights are learned from the crosswalk
    entries of earlier names. A new name's own entry is returned as `listed_number` but is never
    used for matching. Employees with the same name are disambiguated by comparing employment and
    billing periods. Names whose best score is below `min_score` are left unmatched.
    """
    tables = open_tables(spark, data)
    names, employees = run_concurrently(
        spark,
        lambda: materialize(_billed_names(tables)),
        lambda: materialize(_employee_name_variants(tables)),
    )
    candidates = materialize(_generate_candidates(names, employees))
    is_new = col("first_billed") >= from_month
    train_df = candidates.filter(~is_new & col("listed_number").isNotNull())
    score = fit_logistic_regression(
        train_df, "employee_number = listed_number", _FEATURE_CONDITIONS
    )
    best_matches = (
        candidates.withColumn("score", score)
        .filter(is_new)
        .groupBy(*NAME)
        .agg(
            expr(
                f"min(struct(-score, {_MISMATCH_COST}, score, employee_number)) AS best"
            )
        )
        .filter(col("best.score") >= min_score)
    )
    predictions = names.filter(is_new).join(best_matches, list(NAME), "left")
    return predictions.select(
        *NAME, "listed_number", "best.employee_number", "best.score"
    )


def parse_names(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `Last, First M.` or `First M. Last` into an `output_col` struct of uppercase parts."""
    normalized = regexp_replace(upper(strip_accents(input_col)), r"(?U)\s", " ")
    cleaned = trim(regexp_replace(normalized, r"[^\p{L}, ]", ""))
    reordered = df.withColumn(
        "text", regexp_replace(cleaned, "^([^,]*) ([^ ,]+)$", "$2, $1")
    )
    return reordered.selectExpr(
        "*",
        "replace(substring_index(text, ',', 1), ' ') AS surname",
        "regexp_extract(text, ', *([^ ,]+)') AS given",
        "regexp_extract(text, ', *[^ ,]+ +([^ ,])') AS initial",
    ).selectExpr(
        *df.columns,
        f"struct(surname, given, initial, surname || given letters) {output_col}",
    )


def _billed_names(tables: Tables) -> DataFrame:
    lines = drop_null_rows(
        clean_vision_lines(tables["vision_sheets"]), "subscriber_name"
    )
    names = lines.groupBy(*NAME).agg(
        F.min("bill_month").alias("first_billed"),
        F.max("bill_month").alias("last_billed"),
    )
    crosswalk = deduplicate_by_name(trimmed_entries(tables))
    crosswalk = crosswalk.selectExpr(*NAME, "employee_number AS listed_number")
    return parse_names(
        names.join(crosswalk, list(NAME), "left"), "subscriber_name", "billed"
    )


def _employee_name_variants(tables: Tables) -> DataFrame:
    """Return one row per employee number and name variant, with its date range in the HR data."""
    employees = clean_employees(tables["employee_master"])
    last_employed = F.max(when(~has_left(), col("bill_month")))
    variants = (
        drop_null_rows(employees, "employee_number", "employee_name")
        .groupBy(*EMPLOYEE_KEYS, "employee_name")
        .agg(
            F.min("bill_month").alias("first_listed"),
            F.max("bill_month").alias("last_listed"),
            coalesce(last_employed, F.min("bill_month")).alias("last_employed"),
        )
    )
    parsed = parse_names(variants, "employee_name", "staff")
    name_keys = ["employer_id", "staff"]
    is_ambiguous = expr("min(employee_number) < max(employee_number) AS has_namesakes")
    return join_aggregate(
        parsed, parsed.groupBy(*name_keys).agg(is_ambiguous), name_keys
    )


def _generate_candidates(names: DataFrame, employees: DataFrame) -> DataFrame:
    """Pair each billed name with full or truncated employee names within an edit distance of two.

    Blocking uses the whole billed name, so common surnames do not produce large candidate blocks.
    """
    probes = names.filter("billed.letters != ''").withColumn(
        "probe", col("billed.letters")
    )
    lengths = f"sequence(least({_MIN_GIVEN_NAME_LENGTH}, length(staff.given)), length(staff.given))"
    targets = (
        employees.filter("staff.letters != ''")
        .selectExpr("employer_id", "staff", f"explode({lengths}) AS kept")
        .selectExpr(
            "employer_id", "staff", "staff.surname || left(staff.given, kept) AS target"
        )
        .distinct()
    )
    matches = find_fuzzy_matches(probes, targets, ["employer_id"]).join(
        targets, ["employer_id", "target"]
    )
    pairs = matches.select("employer_id", "probe", "staff").distinct()
    return probes.join(pairs, ["employer_id", "probe"]).join(
        employees, ["employer_id", "staff"]
    )
