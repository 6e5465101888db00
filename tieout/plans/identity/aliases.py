"""Resolve aliases of vision subscribers whose name changed but whose member ID did not."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tieout.operators.columns import drop_null_rows, union_by_name
from tieout.operators.paths import find_nearest_sources
from tieout.operators.skew import join_aggregate
from tieout.plans.loads.extracts import clean_crosswalk
from tieout.plans.loads.vision import clean_vision_lines
from tieout.schemas import NAME
from tieout.sources.tables import Data, open_tables
from tieout.workspace import materialize

_MEMBER_ID_KEYS = ("employer_id", "member_id")


def subscriber_alias_resolution(spark: SparkSession, data: Data) -> DataFrame:
    """Resolve renamed vision subscribers to crosswalk names through shared member IDs.

    `candidates` counts the employee numbers of the nearest matched names. `employee_number` is
    null unless there is exactly one candidate.
    """
    tables = open_tables(spark, data)
    lines = drop_null_rows(
        clean_vision_lines(tables["vision_sheets"]), "subscriber_name"
    )
    crosswalk = drop_null_rows(
        clean_crosswalk(tables["subscriber_crosswalk"]), "employee_number"
    )
    members = lines.select(*NAME, "member_id").distinct()
    links = materialize(join_aggregate(members, crosswalk.distinct(), NAME, "left"))
    names = links.groupBy(*NAME).agg(
        count_distinct("employee_number").alias("listed"),
        F.min("employee_number").alias("own"),
    )
    return names.join(_resolve_unknown_names(links), list(NAME), "left").selectExpr(
        *NAME,
        "IF(listed > 0, 0, int(distance DIV 2)) AS hops",
        "coalesce(n_sources, listed) AS candidates",
        "IF(candidates = 1, coalesce(source.label, own), NULL) AS employee_number",
    )


def _resolve_unknown_names(links: DataFrame) -> DataFrame:
    """Find the nearest employee numbers for each unmatched name by traversing member IDs.

    Using member IDs as intermediate nodes avoids pairwise edges between all names sharing an ID.
    """

    def build_edges(df: DataFrame, column: str) -> DataFrame:
        a, b = (
            f"struct('{name}' AS kind, {name} AS label)"
            for name in (column, "member_id")
        )
        return df.selectExpr("employer_id", f"{a} AS a", f"{b} AS b").distinct()

    unmatched = links.filter("member_id IS NOT NULL AND employee_number IS NULL")
    neighbors = join_aggregate(
        links, unmatched.select(*_MEMBER_ID_KEYS).distinct(), _MEMBER_ID_KEYS, "semi"
    )
    source_edges = build_edges(
        drop_null_rows(neighbors, "employee_number"), "employee_number"
    )
    reachable = find_nearest_sources(
        union_by_name(source_edges, build_edges(unmatched, "subscriber_name")),
        source_edges.selectExpr("employer_id", "a AS node").distinct(),
        ["employer_id"],
    )
    names = reachable.filter("node.kind = 'subscriber_name'")
    return names.withColumn("subscriber_name", col("node.label"))
