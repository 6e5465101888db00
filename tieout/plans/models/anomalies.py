"""Invoice-level anomaly detection for review before payment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lit,
    percentile_approx,
    struct,
    try_divide,
    zeroifnull,
)

from tieout.functions.text import to_sql_literals
from tieout.functions.totals import weighted_count, weighted_sum
from tieout.operators.columns import union_by_name
from tieout.operators.copies import merge_extracts
from tieout.operators.skew import join_aggregate, number_lines
from tieout.plans.loads.life import clean_life_members, unpivot_life_premiums
from tieout.plans.loads.medical import clean_medical_lines
from tieout.plans.loads.vision import clean_vision_lines
from tieout.profiles import (
    COVERAGES,
    DEFAULT_PROFILES,
    SALARY_COVERAGES,
    TIERS,
    Profiles,
)
from tieout.schemas import INVOICE_KEYS
from tieout.sources.tables import Data, Tables, open_tables
from tieout.workspace import materialize

_MEASURES = ("total", "members", "tier_mix", "retro_share")

# Amounts and headcounts are compared on a logarithmic scale, so that changes are relative.
_HISTORY_SIGNALS = {
    "total": "asinh(total)",
    "headcount": "asinh(members)",
    "tier_mix": "tier_mix",
    "retro_share": "retro_share",
}
_PEER_SIGNALS = {
    "cost_per_member": "asinh(try_divide(total, members))",
    "tier_mix": "tier_mix",
    "retro_share": "retro_share",
}
# Peer invoices share a month, benefit and size band (0-7, 8-31 or 32+ members).
_SIZE_BAND = "CASE WHEN members < 8 THEN 0 WHEN members < 32 THEN 1 ELSE 2 END"
# Lower bound on the robust standard deviation, so near-identical peers do not inflate z-scores.
_MIN_SPREAD = 0.05


def invoice_anomaly_scores(
    spark: SparkSession,
    data: Data,
    months_back: int = 6,
    profiles: Profiles = DEFAULT_PROFILES,
) -> DataFrame:
    """Rank each month's invoices from all three carriers by anomaly score.

    `history_score` compares total, headcount, tier mix and retro share with the median of the
    employer's previous invoices, adjusted for the peer group's change that month. `peer_score`
    compares cost per member, tier mix and retro share with the peer group. Each is the largest
    absolute robust z-score among its signals, and `score` is the greater of the two. No data from
    later months is used.

    `tier_mix` is the share of current lines that cover dependents or, for life, are voluntary.
    """
    invoices = materialize(_invoice_measures(open_tables(spark, data), profiles))
    signals = _signals(invoices, months_back)
    peer_keys = ["benefit", "bill_month", "size_band", "basis", "signal"]
    quantiles = signals.groupBy(*peer_keys).agg(
        percentile_approx("value", [0.16, 0.5, 0.84]).alias("q")
    )
    z_score = expr(f"abs(value - q[1]) / greatest((q[2] - q[0]) / 2, {_MIN_SPREAD})")
    top_signal = F.max(
        struct("spreads", expr("signal || ' against ' || basis AS reason"))
    )
    scores = materialize(
        join_aggregate(signals, quantiles, peer_keys)
        .withColumn("spreads", z_score)
        .groupBy(*INVOICE_KEYS, *_MEASURES)
        .agg(
            expr("max(IF(basis = 'history', spreads, NULL)) AS history_score"),
            expr("max(IF(basis = 'peers', spreads, NULL)) AS peer_score"),
            F.max("spreads").alias("score"),
            top_signal["reason"].alias("reason"),
            lit(1).alias("copies"),
        )
    )
    ranked = number_lines(scores, ["bill_month"], [desc("score")])
    return ranked.withColumnRenamed("line_no", "rank_no").drop("copies")


def _invoice_measures(tables: Tables, profiles: Profiles) -> DataFrame:
    medical = clean_medical_lines(tables["medical_invoice"], profiles.medical)
    vision = clean_vision_lines(tables["vision_sheets"], profiles.vision)
    tiered = union_by_name(
        medical.withColumnRenamed("ssn", "member"),
        vision.withColumnRenamed("subscriber_name", "member"),
    ).withColumn("is_extended", col("tier") != TIERS[0])
    life = merge_extracts(
        clean_life_members(tables["life_sheets"]), "section", "ssn", *COVERAGES
    )
    lines = union_by_name(
        merge_extracts(tiered, "benefit", "member", "is_extended", "is_retro", "cost"),
        unpivot_life_premiums(life).selectExpr(
            "*",
            f"'{profiles.life.benefit}' AS benefit",
            "ssn AS member",
            f"coverage NOT IN ({to_sql_literals(SALARY_COVERAGES)}) AS is_extended",
            "section = 'adjustment' AS is_retro",
            "amount AS cost",
        ),
    )
    extended_count = weighted_count("is_extended AND NOT is_retro")
    current_count = weighted_count("NOT is_retro")
    retro_cost = weighted_sum("abs(cost)", "is_retro")
    gross_cost = weighted_sum("abs(cost)")
    return lines.groupBy(*INVOICE_KEYS).agg(
        weighted_sum("cost").alias("total"),
        expr("count(DISTINCT IF(is_retro, NULL, member)) AS members"),
        try_divide(extended_count, current_count).alias("tier_mix"),
        zeroifnull(try_divide(retro_cost.cast("double"), gross_cost)).alias(
            "retro_share"
        ),
    )


def _signals(invoices: DataFrame, months_back: int) -> DataFrame:
    """Return one row per invoice, `basis` and `signal`, with the `value` to compare with peers."""
    window = Window.partitionBy("employer_id", "benefit").orderBy("bill_month")
    lookback = window.rowsBetween(-months_back, -1)
    values = {("peers", name): expr(sql) for name, sql in _PEER_SIGNALS.items()}
    for name, sql in _HISTORY_SIGNALS.items():
        values["history", name] = expr(sql) - percentile_approx(expr(sql), 0.5).over(
            lookback
        )
    signal_structs = (
        struct(
            lit(basis).alias("basis"), lit(name).alias("signal"), value.alias("value")
        )
        for (basis, name), value in values.items()
    )
    with_signals = invoices.withColumn("signals", array(*signal_structs))
    return with_signals.selectExpr(
        *invoices.columns, f"{_SIZE_BAND} AS size_band", "inline(signals)"
    )
