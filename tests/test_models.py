"""Check approximations against exact results and evaluate models on held-out months."""

import bisect
import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support.books import MONTH, month, ssn
from tests.support.compare import (
    assert_same_rows,
    to_multiset,
    run_reference_query,
    collect_rows,
)
from tieout.plans import estimates, models
from tieout.plans.loads.extracts import clean_crosswalk
from tieout.schemas import NAME
from tieout.sources.tables import Tables


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


def share(values) -> float:
    values = list(values)
    return sum(values) / len(values)


def test_approx_member_counts_are_within_tolerance_at_every_cube_level(spark, data_dir):
    payroll = run_reference_query("payroll_load", data_dir).filter("ssn IS NOT NULL")
    exact_counts = payroll.query(
        "people",
        "SELECT benefit, bill_month, count(DISTINCT ssn) FROM people GROUP BY CUBE (1, 2)",
    )
    expected = {row[:2]: row[2] for row in exact_counts.fetchall()}
    rows = estimates.approx_covered_members(spark, data_dir).collect()
    assert {row[:2]: row.members for row in rows} == pytest.approx(expected, rel=0.02)


def test_approx_variance_quantiles_are_within_one_rank(spark, data_dir):
    variances_by_group = defaultdict(list)
    members = run_reference_query("member_variance", data_dir).filter(
        "status LIKE '%erbilled'"
    )
    for *group_key, variance in (
        members.select("bill_month, status, abs(variance)").order("3").fetchall()
    ):
        variances_by_group[tuple(group_key)].append(variance)
    rows = estimates.approx_variance_quantiles(spark, data_dir).collect()
    assert len(rows) == len(variances_by_group)
    for row in rows:
        values = sorted(variances_by_group[row.bill_month, row.status])
        assert (row.members, row.largest) == (len(values), values[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, variance in enumerate(values, start=1)
                if variance == estimate
            ]
            assert min(abs(rank - quantile * len(values)) for rank in ranks) <= 1


def test_note_classifier_is_accurate_and_calibrated(spark, data_dir):
    notes = (
        models.note_cause_classifier(spark, data_dir)
        .filter("cause IS NOT NULL")
        .collect()
    )
    accuracy = share(note.cause == note.predicted_cause for note in notes)
    assert accuracy >= 0.78
    assert share(note.confidence for note in notes) == pytest.approx(accuracy, abs=0.07)


def test_predicted_cause_depends_only_on_note_text(spark, books, tmp_path):
    # The notes are synthetic test data.
    notes = [
        (-3, "left in May", "late_termination"),
        (-3, "old price used", "stale_rate"),
    ]
    notes += [
        (0, "Old PRICE", "proration"),
        (0, "old price", None),
        (0, None, None),
        (0, "", None),
    ]
    for note_id, (offset, text, cause) in enumerate(notes):
        fields = {"note_text": text, "cause": cause, "bill_month": month(offset)}
        books.add("review_notes", note_id=note_id, **fields)
    data_dir = books.write(tmp_path)
    predictions = {
        row[0]: row[2:]
        for row in models.note_cause_classifier(spark, data_dir).collect()
    }
    assert (
        predictions[2] == predictions[3]
        and predictions[2][0] == "stale_rate"
        and predictions[4] == predictions[5]
    )
    untrained_df = models.note_cause_classifier(spark, data_dir, from_month=month(-3))
    assert collect_rows(untrained_df, "predicted_cause") == {(None,): len(notes)}


def test_new_subscribers_are_matched_without_their_crosswalk_entries(spark, data_dir):
    matches_df = models.subscriber_match_model(spark, data_dir)
    new_names = run_reference_query("listed_names", data_dir).filter(
        "first_billed >= '2024-01-01'"
    )
    expected = new_names.select("employer_id, subscriber_name, listed_number")
    assert_same_rows(matches_df.drop("employee_number", "score"), expected)
    rows = matches_df.collect()
    assert (
        share(r.employee_number == r.listed_number for r in rows if r.listed_number)
        >= 0.9
    )
    assert all(
        0 <= r.score <= 1 if r.employee_number else r.score is None for r in rows
    )

    tables = Tables(spark, data_dir)
    train_crosswalk_df = clean_crosswalk(tables["subscriber_crosswalk"]).join(
        matches_df, list(NAME), "anti"
    )
    unlabeled_matches_df = models.subscriber_match_model(
        spark, tables.replacing(subscriber_crosswalk=train_crosswalk_df)
    )
    assert collect_rows(unlabeled_matches_df.drop("listed_number")) == collect_rows(
        matches_df.drop("listed_number")
    )


def test_same_name_employees_are_disambiguated_by_billed_months(spark, books, tmp_path):
    employment_offsets = {1: range(-7, -3), 2: range(-2, 0), 3: range(1, 2)}
    spellings = {1: "DOE, JOHANNA", 2: "DOE, JOH", 3: "DOW, JOHAN"}
    for member, offsets in employment_offsets.items():
        for offset in offsets:
            rows = [[], ["Product Type", "Subscriber Name"], ["VIS", spellings[member]]]
            books.sheet(
                "vision_sheets", "Membership Details", rows, bill_month=month(offset)
            )
            books.employee(
                member, employee_name="Doe, Johanna", bill_month=month(offset)
            )
    matches_df = models.subscriber_match_model(spark, books.write(tmp_path))
    assert {
        row.subscriber_name: row.employee_number for row in matches_df.collect()
    } == {name: f"{member:04d}" for member, name in spellings.items()}


def test_credit_risk_ranks_credited_charges_higher_without_data_leakage(
    spark, data_dir
):
    risk_df = models.retro_credit_risk(spark, data_dir)
    charges = run_reference_query("credited_charges", data_dir).filter(
        "bill_month >= '2024-05-01'"
    )
    assert_same_rows(risk_df.drop("risk"), charges)
    settled_rows = risk_df.filter("bill_month < '2024-07-01'").collect()
    neg_scores = sorted(row.risk for row in settled_rows if not row.credited)
    roc_auc = share(
        (
            bisect.bisect_left(neg_scores, row.risk)
            + bisect.bisect_right(neg_scores, row.risk)
        )
        / 2
        / len(neg_scores)
        for row in settled_rows
        if row.credited
    )
    assert roc_auc >= 0.9

    cutoff = dt.date(2024, 5, 1)
    months_to_cutoff = [
        month(offset) for offset in range(-24, 0) if month(offset) <= cutoff
    ]
    point_in_time_df = models.retro_credit_risk(
        spark, Tables(spark, data_dir).only(months=months_to_cutoff)
    )
    full_run_df = risk_df.filter(col("bill_month") == cutoff)
    assert collect_rows(point_in_time_df.drop("credited")) == collect_rows(
        full_run_df.drop("credited")
    )


def test_forecast_is_no_worse_than_naive_baseline(spark, data_dir):
    lines = run_reference_query("medical_invoice_load", data_dir).filter("NOT is_retro")
    totals = lines.aggregate(
        "employer_id, bill_month, coalesce(sum(cost), 0)"
    ).fetchall()
    totals = {
        (employer_id, bill_month): total
        for employer_id, bill_month, total in sorted(totals)
    }
    last_totals = {
        key[0]: total for key, total in totals.items() if key[1] < dt.date(2024, 7, 1)
    }
    rows = models.premium_forecast(spark, data_dir).collect()
    assert len(rows) == 3 * len(last_totals)
    assert all(
        r.low <= r.forecast <= r.high and r.actual == totals.get(r[:2]) for r in rows
    )
    billed_rows = [row for row in rows if row.actual is not None]
    total_abs_error = sum(abs(float(row.actual) - row.forecast) for row in billed_rows)
    assert total_abs_error <= sum(
        abs(row.actual - last_totals[row.employer_id]) for row in billed_rows
    )
    assert (
        0.7
        <= share(row.low <= float(row.actual) <= row.high for row in billed_rows)
        <= 0.93
    )


def test_forecast_handles_single_month_of_history(spark, books, tmp_path):
    books.medical_line(1, "100", bill_month=month(-6))
    books.medical_line(1, None, bill_month=month(-1), employer_id=2)
    books.medical_line(1, "5000")
    forecast_df = models.premium_forecast(spark, books.write(tmp_path), MONTH, months=1)
    assert collect_rows(
        forecast_df, "employer_id", "actual", "low", "forecast", "high"
    ) == to_multiset([(1, "5000.00", 90.0, 100.0, 110.0), (2, None, 0.0, 0.0, 0.0)])


def test_injected_anomalies_rank_highest_in_their_month(
    spark, books, tmp_path, tiny_tasks
):
    rng = random.Random(11)
    for employer_id, offset, member in itertools.product(
        range(30), range(-3, 1), range(20)
    ):
        fields = {"employer_id": employer_id, "bill_month": month(offset)}
        anomaly_case = employer_id if offset == 0 else None
        if anomaly_case == 1:
            fields["contract_type"] = "Family"
        if anomaly_case == 2 and member < 10:
            books.medical_line(member, "30", activity="Retroactivity", **fields)
            books.medical_line(member, "-30", activity="Retroactivity", **fields)
        cost = rng.randint(95, 105) * (3 if anomaly_case == 0 else 1)
        books.medical_line(member, str(cost), **fields)
    scores_df = models.invoice_anomaly_scores(spark, books.write(tmp_path))
    latest_rows = sorted(
        scores_df.filter(col("bill_month") == MONTH).collect(), key=lambda r: r.rank_no
    )
    assert [row.rank_no for row in latest_rows] == list(range(1, 31))
    top_features = {row.employer_id: row.reason.split()[0] for row in latest_rows[:3]}
    assert top_features[0] in ("total", "cost_per_member")
    assert (top_features[1], top_features[2]) == ("tier_mix", "retro_share")
    assert latest_rows[2].score > 4 and latest_rows[3].score < 1
    earlier_rows = scores_df.filter(col("bill_month") < MONTH).collect()
    assert all(row.score < 1 and row.members == 20 for row in earlier_rows)
    assert all(
        (row.history_score is None) == (row.bill_month == month(-3))
        for row in earlier_rows
    )


def test_sample_always_selects_large_lines_and_treats_duplicates_separately(
    spark, books, tmp_path
):
    for member, cost, copies in ((1, "12500", 1), (2, "-60000", 1), (3, "10000", 5)):
        for _ in range(copies):
            books.medical_line(member, cost)
    sample_df = estimates.monetary_unit_sample(spark, books.write(tmp_path))
    assert collect_rows(sample_df, "ssn", "running_total", "hits") == to_multiset(
        [
            (ssn(1), "12500.00", 1),
            (ssn(2), "72500.00", 2),
            (ssn(3), "92500.00", 1),
            (ssn(3), "112500.00", 1),
        ]
    )
