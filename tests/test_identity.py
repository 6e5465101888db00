"""Tests for fuzzy joins and graph searches against brute-force results. All data is synthetic."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from tests.support.books import month
from tests.support.compare import (
    assert_same_rows,
    to_multiset,
    run_reference_query,
    collect_rows,
)
from tieout.operators.graphs import connected_components
from tieout.operators.spelling import find_fuzzy_matches
from tieout.plans import identity
from tieout.plans.identity.crosswalk import suggested_changes
from tieout.plans.variances import mistyped_ssn_pairing
from tieout.session import ROWS_PER_TASK
from tieout.sinks.versioned import read_table


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def add_billed_names(books, name_id_pairs: list[tuple[str | None, str | None]]) -> None:
    header = ["Product Type", "Subscriber Name", "Member ID No."]
    rows = [["VIS", name, member_id] for name, member_id in name_id_pairs]
    books.sheet("vision_sheets", "Membership Details", [[], header, *rows])


def test_fuzzy_matching_finds_all_pairs_within_edit_distance_two(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("AB", k=rng.randint(1, 9))) for _ in range(150)}
    base_word = "".join(rng.choices("ABCDEFG", k=14))
    for i, j in itertools.combinations(range(len(base_word) + 1), 2):
        num_deleted = rng.randint(0, 1)
        replacement = rng.choice(["", "X"])
        words.add(
            base_word[:i]
            + "X" * rng.randint(0, 1)
            + base_word[i + num_deleted : j]
            + replacement
            + base_word[j + 1 :]
        )
    words |= {base_word, f"XX{base_word}", f"X{base_word}X", f"{base_word}XX"}
    df = spark.createDataFrame(
        [(1, word, word) for word in words], ["g", "probe", "target"]
    )
    distances = ((1, a, b, edit_distance(a, b)) for a in words for b in words)
    assert collect_rows(find_fuzzy_matches(df, df, ["g"])) == to_multiset(
        d for d in distances if d[3] <= 2
    )


def test_connected_components_follow_long_chains_within_each_group(spark):
    rng, nodes = random.Random(4), list(range(200))
    rng.shuffle(nodes)
    chain_edges = [("chain", a, b) for a, b in itertools.pairwise(nodes)]
    star_edges = [("star", 150, node) for node in range(100, 160)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, ("star", 1, 2), ("star", 3, 3)], ["g", "a", "b"]
    )
    assert collect_rows(connected_components(edges_df, ["g"])) == to_multiset(
        [
            *(("chain", node, 0) for node in range(1, 200)),
            *(("star", node, 100) for node in range(101, 160)),
            ("star", 2, 1),
        ]
    )


@pytest.mark.parametrize("length, rows_per_task", [(6, 1), (300, 1000)])
def test_aliases_resolve_transitively_through_shared_ids(
    spark, books, tmp_path, settings, length, rows_per_task
):
    settings({ROWS_PER_TASK: str(rows_per_task)})
    rng = random.Random(6)
    chain_edges = [
        (f"CHAIN {step + offset}", f"C{step}")
        for step in range(length)
        for offset in (0, 1)
    ]
    random_edges = [
        (f"NAME {rng.randrange(60)}", f"T{rng.randrange(45)}") for _ in range(110)
    ]
    add_billed_names(
        books,
        [
            *chain_edges,
            *random_edges,
            ("ALONE", None),
            ("ALSO ALONE", None),
            (None, "C0"),
        ],
    )
    crosswalk_entries = [
        ("CHAIN 0", "1"),
        *((f"NAME {n % 12}", str(n % 7)) for n in range(15)),
    ]
    for name, employee_number in [*crosswalk_entries, ("ALONE", "NA")]:
        books.add(
            "subscriber_crosswalk",
            subscriber_name=name,
            employee_number=employee_number,
        )
    data_dir = books.write(tmp_path)
    resolved_df = identity.subscriber_alias_resolution(spark, data_dir)
    assert_same_rows(
        resolved_df, run_reference_query("subscriber_alias_resolution", data_dir)
    )
    assert resolved_df.filter(f"subscriber_name = 'CHAIN {length}'").first()[2:] == (
        length,
        1,
        "1",
    )


def test_placeholder_name_or_id_does_not_cause_join_explosion(spark, books, tmp_path):
    size, name_id_pairs = 20_000, []
    for n in range(size):
        books.add(
            "subscriber_crosswalk", subscriber_name=f"KNOWN {n}", employee_number=str(n)
        )
        name_id_pairs += [
            (f"KNOWN {n}", f"K{n}"),
            ("NOBODY", f"K{n}"),
            (f"KNOWN {n}", "NONE"),
        ]
        name_id_pairs += [
            (f"FAR {n}", f"F{n}"),
            ("NOBODY", f"F{n}"),
            (f"NEAR {n}", "NONE"),
        ]
    add_billed_names(books, name_id_pairs)
    resolved_df = identity.subscriber_alias_resolution(spark, books.write(tmp_path))
    expected = {(0, 1): size, (1, size): size + 1, (2, size): size}
    assert collect_rows(resolved_df, "hops", "candidates") == expected


def test_placeholder_id_shared_by_many_resolved_and_unresolved_names(
    spark, books, tmp_path
):
    size, name_id_pairs = 20_000, []
    for n in range(size):
        books.add(
            "subscriber_crosswalk", subscriber_name=f"KNOWN {n}", employee_number=str(n)
        )
        name_id_pairs += [
            (f"KNOWN {n}", f"K{n}"),
            (f"NEAR {n}", f"K{n}"),
            (f"NEAR {n}", "NONE"),
        ]
        name_id_pairs += [
            (f"WAITING {n}", "NONE"),
            (f"WAITING {n}", "OTHER"),
            (f"FAR {n}", "OTHER"),
        ]
    add_billed_names(books, name_id_pairs)
    resolved_df = identity.subscriber_alias_resolution(spark, books.write(tmp_path))
    expected = dict.fromkeys([(0, 1), (1, 1), (2, size), (3, size)], size)
    assert collect_rows(resolved_df, "hops", "candidates") == expected


def test_mistyped_ssns_pair_greedily(spark, books, tmp_path):
    rng = random.Random(8)
    for offset, digits in itertools.product(
        range(3), itertools.product("012", repeat=3)
    ):
        amount = str(rng.randint(1, 4))
        scope = {"bill_month": month(offset)}
        raw_ssn = ["{}{}{}000000", "000000{}{}{}", "00{}{}{}000"][offset].format(
            *digits
        )
        if rng.random() < 0.5:
            books.medical_line(0, amount, member_ssn=raw_ssn, **scope)
        else:
            books.deduction(0, amount, ssn=raw_ssn, **scope)
    data_dir = books.write(tmp_path)
    full_ssn_variances = run_reference_query("member_variance", data_dir).filter(
        "length(ssn) = 9"
    )
    members = full_ssn_variances.select("bill_month, ssn, variance").fetchall()
    candidates = []
    for (bill_month, bill_ssn, billed), (
        payroll_month,
        payroll_ssn,
        deducted,
    ) in itertools.product(members, members):
        transpositions = {
            bill_ssn[:n] + bill_ssn[n + 1] + bill_ssn[n] + bill_ssn[n + 2 :]
            for n in range(8)
        }
        one_digit_differs = sum(a != b for a, b in zip(bill_ssn, payroll_ssn)) == 1
        if (
            bill_month == payroll_month
            and billed > 0 > deducted
            and (one_digit_differs or payroll_ssn in transpositions)
        ):
            net_variance = billed + deducted
            typo_type = "digit" if one_digit_differs else "swap"
            candidates.append(
                (
                    bill_month,
                    abs(net_variance),
                    bill_ssn,
                    payroll_ssn,
                    typo_type,
                    net_variance,
                )
            )
    expected, matched_keys = [], set()
    for bill_month, _, bill_ssn, payroll_ssn, typo_type, net_variance in sorted(
        candidates
    ):
        if matched_keys.isdisjoint(
            pair_keys := {(bill_month, bill_ssn), (bill_month, payroll_ssn)}
        ):
            matched_keys |= pair_keys
            expected.append((bill_ssn, payroll_ssn, typo_type, net_variance))
    pairs_df = mistyped_ssn_pairing(spark, data_dir).drop("employer_id", "bill_month")
    assert collect_rows(pairs_df) == to_multiset(expected)
    assert len(candidates) > len(expected) > 10


def test_crosswalk_upsert_applies_confident_matches_and_keeps_manual_entries(
    spark, books, tmp_path
):
    employee_names = [
        "Abé, Ann",
        "Bixby, Bo",
        "Cole, Cyrus",
        "Dunn, Dee",
        "Dunn, Dee",
        "Eck, Edwina",
    ]
    for member, name in enumerate(employee_names, start=1):
        books.employee(member, employee_name=name)
    billed_names = ["ABE, ANNE", "BIXBY, BO", "COLE, CYRUS", "DUNN, DEE", "ECK, EDWI"]
    add_billed_names(books, [(name, None) for name in billed_names])
    crosswalk_entries = [(1, "NA"), (2, None), (2, " 9"), (3, None), (4, "7"), (4, "8")]
    for name_index, employee_number in crosswalk_entries:
        books.add(
            "subscriber_crosswalk",
            subscriber_name=billed_names[name_index],
            employee_number=employee_number,
        )
    data_dir = books.write(tmp_path)

    crosswalk_df = identity.crosswalk_upsert(spark, data_dir, f"{tmp_path}/out")
    assert collect_rows(crosswalk_df.drop("employer_id")) == to_multiset(
        [
            ("ABE, ANNE", "0001", "inserted"),
            ("BIXBY, BO", "0002", "filled"),
            ("COLE, CYRUS", "9", "kept"),
            ("DUNN, DEE", None, "blank"),
            ("ECK, EDWI", None, "conflict"),
        ]
    )
    conflicts_df = read_table(spark, f"{tmp_path}/out/conflicts")
    assert collect_rows(conflicts_df, "employee_number") == to_multiset(
        [("7",), ("8",)]
    )
    upserted_df = crosswalk_df.filter(col("action").isin("inserted", "filled")).drop(
        "action"
    )
    assert suggested_changes(
        read_table(spark, f"{tmp_path}/out/crosswalk"), upserted_df
    ).isEmpty()
