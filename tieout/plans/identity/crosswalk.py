"""Fill gaps in the manually maintained crosswalk of vision subscriber names to employee numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tieout.functions.text import normalize_name, strip_text
from tieout.operators.columns import drop_null_rows
from tieout.operators.spelling import find_fuzzy_matches
from tieout.plans.audits.tiered import unmatched_members
from tieout.plans.loads.extracts import clean_crosswalk, clean_employees
from tieout.plans.loads.vision import clean_vision_lines
from tieout.schemas import EMPLOYEE_KEYS, NAME
from tieout.sinks.versioned import VersionedTable, publish
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import new_temp_path, materialize


def subscriber_name_suggestions(spark: SparkSession, data: Data) -> DataFrame:
    """Suggest an employee for each unmatched vision name by fuzzy matching within edit distance 2.

    Only letters are compared. `candidates` counts the employees tied at the minimum distance, and
    the lowest employee number breaks the tie.
    """
    tables = open_tables(spark, data)
    probe_keys = ["employer_id", "probe"]
    billed_names = drop_null_rows(
        clean_vision_lines(tables["vision_sheets"]), *NAME
    ).select(*NAME)
    crosswalk = clean_crosswalk(tables["subscriber_crosswalk"])
    unmatched = unmatched_members(billed_names.distinct(), crosswalk)
    names = materialize(
        unmatched.select(*NAME, normalize_name("subscriber_name").alias("probe"))
    )
    employees = employee_names(tables).withColumn(
        "target", normalize_name("employee_name")
    )
    matches = find_fuzzy_matches(
        names.filter("probe != ''"), employees.filter("target != ''"), ["employer_id"]
    )
    best_matches = (
        matches.withColumn(
            "least", F.min("distance").over(Window.partitionBy(*probe_keys))
        )
        .filter("distance = least")
        .join(employees, ["employer_id", "target"])
        .groupBy(*probe_keys)
        .agg(
            F.min("employee_number").alias("employee_number"),
            F.min("distance").alias("distance"),
            count_distinct("employee_number").alias("candidates"),
        )
    )
    return names.join(best_matches, probe_keys, "left").selectExpr(
        *NAME, "employee_number", "distance", "coalesce(candidates, 0) AS candidates"
    )


def crosswalk_upsert(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Upsert high-confidence suggestions into a copy of the crosswalk, deduplicated by name.

    Manually entered employee numbers are never overwritten. Names with conflicting numbers get a
    null, and their entries are written to the `conflicts` table for review.
    """
    output_dir = output_dir or new_temp_path(spark, "crosswalk")
    entries = trimmed_entries(open_tables(spark, data))
    crosswalk = VersionedTable(spark, f"{output_dir}/crosswalk", NAME)
    crosswalk.overwrite(deduplicate_by_name(entries))
    conflicts = crosswalk.read().filter("action = 'conflict'")
    publish(
        entries.join(conflicts, list(NAME), "semi").distinct(),
        f"{output_dir}/conflicts",
    )
    accepted = subscriber_name_suggestions(spark, data).filter(
        "candidates = 1 AND distance <= 1"
    )
    crosswalk.replace(suggested_changes(crosswalk.read(), accepted))
    return crosswalk.read()


def employee_names(tables: Tables) -> DataFrame:
    """Return the distinct names for each employee number across all months."""
    employees = clean_employees(tables["employee_master"]).select(
        *EMPLOYEE_KEYS, "employee_name"
    )
    return drop_null_rows(employees, *employees.columns).distinct()


def trimmed_entries(tables: Tables) -> DataFrame:
    """Return crosswalk entries that have a subscriber name, with employee numbers also trimmed."""
    entries = drop_null_rows(
        clean_crosswalk(tables["subscriber_crosswalk"]), "subscriber_name"
    )
    return entries.withColumn("employee_number", strip_text("employee_number"))


def deduplicate_by_name(entries: DataFrame) -> DataFrame:
    """Return each name with its unique employee number (`kept`) or null (`conflict`, `blank`)."""
    names = entries.groupBy(*NAME).agg(
        F.min("employee_number").alias("lowest"),
        F.max("employee_number").alias("highest"),
    )
    return names.selectExpr(
        *NAME,
        "IF(lowest = highest, lowest, NULL) AS employee_number",
        "CASE WHEN lowest = highest THEN 'kept' WHEN lowest IS NULL THEN 'blank' "
        "ELSE 'conflict' END AS action",
    )


def suggested_changes(crosswalk: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Return suggestions that fill a blank entry or insert a new one, unless already merged."""
    joined = suggestions.join(crosswalk.drop("employee_number"), list(NAME), "left")
    return joined.filter("action IS NULL OR action = 'blank'").selectExpr(
        *NAME, "employee_number", "IF(action IS NULL, 'inserted', 'filled') AS action"
    )
