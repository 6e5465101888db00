"""Link records through shared identifiers using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from tieout.operators.columns import drop_null_rows, union_by_name
from tieout.operators.graphs import connected_components
from tieout.operators.skew import join_aggregate
from tieout.plans.loads.extracts import clean_employees
from tieout.plans.loads.medical import clean_medical_lines
from tieout.schemas import PERSON_KEYS
from tieout.sources.tables import Data, open_tables
from tieout.workspace import materialize

_EMPLOYER_KEYS = ["employer_id"]
_NODE_KEYS = [*_EMPLOYER_KEYS, "node"]


def member_identity_clusters(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster each person's employee numbers, SSNs and member IDs across rehires and corrections.

    Identifiers are prefixed `E:`, `S:` and `M:`. The cluster ID is its minimum identifier.
    """
    tables = open_tables(spark, data)

    def build_ssn_links(df: DataFrame, prefix: str, column: str) -> DataFrame:
        identifier_expr = f"'{prefix}' || nullif({column}, '') AS identifier"
        return df.selectExpr(
            *_EMPLOYER_KEYS, "'S:' || nullif(ssn, '') AS ssn", identifier_expr
        )

    links = union_by_name(
        build_ssn_links(
            clean_employees(tables["employee_master"]), "E:", "employee_number"
        ),
        build_ssn_links(
            clean_medical_lines(tables["medical_invoice"]), "M:", "member_hcc_id"
        ),
    )
    # Add a self-loop for each SSN so that it is treated like any other identifier.
    exploded = links.distinct().selectExpr(
        *PERSON_KEYS, "explode(array(identifier, ssn)) AS identifier"
    )
    links = materialize(drop_null_rows(exploded, "identifier"))

    # Every edge has an SSN endpoint, so each identifier can be represented by its minimum SSN.
    # Connected components then only has to process the few SSNs that share an identifier.
    identifier_keys = [*_EMPLOYER_KEYS, "identifier"]
    cluster_keys = [*_EMPLOYER_KEYS, "root"]
    nodes = links.groupBy(*identifier_keys).agg(
        coalesce(F.min("ssn"), "identifier").alias("node")
    )
    edges = join_aggregate(links, nodes, identifier_keys).selectExpr(
        *_EMPLOYER_KEYS, "ssn a", "node b"
    )
    components = join_aggregate(
        nodes, connected_components(edges, _EMPLOYER_KEYS), _NODE_KEYS, "left"
    )
    components = components.withColumn("root", coalesce("root", "node"))
    clusters = components.groupBy(*cluster_keys).agg(
        F.min("identifier").alias("cluster_id"),
        count("*").alias("cluster_size"),
        expr("count_if(identifier LIKE 'S:%') AS ssn_count"),
    )
    return join_aggregate(components, clusters, cluster_keys).select(
        *identifier_keys, "cluster_id", "cluster_size", "ssn_count"
    )
