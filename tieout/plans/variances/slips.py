"""Fuzzy matching of bill and payroll records left unmatched by a mistyped SSN."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.money import variance
from tieout.operators.graphs import match_greedily
from tieout.operators.spelling import join_on_single_typo
from tieout.plans.variances.members import member_variance
from tieout.profiles import DEFAULT_PROFILES, Profiles
from tieout.schemas import MONEY_TYPE, SCOPE_KEYS
from tieout.sources.tables import Data
from tieout.workspace import materialize

_SSN_COLUMNS = ("bill_ssn", "payroll_ssn")
_SSN_LENGTH = 9


def mistyped_ssn_pairing(
    spark: SparkSession, data: Data, profiles: Profiles = DEFAULT_PROFILES
) -> DataFrame:
    """Match billed members with no deduction to unbilled deductions whose SSN differs by one typo.

    A typo is one substituted digit or a transposition of adjacent digits. Each SSN is matched at
    most once per scope, and pairs with the smallest amount difference take priority.
    """
    unmatched = member_variance(spark, data, profiles).filter(
        "bill_lines = 0 OR payroll_rows = 0"
    )
    return match_mistyped_ssns(materialize(unmatched))


def match_mistyped_ssns(members: DataFrame) -> DataFrame:
    """Greedily match bill-only and payroll-only SSNs one-to-one, smallest amount difference first."""
    billed = members.filter("payroll_rows = 0").selectExpr(
        *SCOPE_KEYS, "ssn AS bill_ssn", "billed"
    )
    deducted = members.filter("bill_lines = 0").selectExpr(
        *SCOPE_KEYS, "ssn AS payroll_ssn", "deducted"
    )
    candidates = join_on_single_typo(
        billed, deducted, SCOPE_KEYS, _SSN_COLUMNS, _SSN_LENGTH
    ).select(
        *SCOPE_KEYS,
        *_SSN_COLUMNS,
        "slip",
        variance("billed", "deducted").cast(MONEY_TYPE).alias("difference")
    )
    return match_greedily(candidates, SCOPE_KEYS, _SSN_COLUMNS, F.abs("difference"))
