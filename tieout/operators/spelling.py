"""Fuzzy joins that use blocking keys to find every matching pair without a cross join."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tieout.session import task_count

MAX_EDIT_DISTANCE = 2

# Two edits affect at most two segments, so the other four are identical in both strings. More
# segments would make the blocking keys more selective, but also generate more of them.
_NUM_SEGMENTS = 6
_OMITTED_SEGMENTS = list(
    itertools.combinations(range(_NUM_SEGMENTS), MAX_EDIT_DISTANCE)
)
_LENGTH_DELTAS = [
    deltas
    for deltas in itertools.product(
        range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=MAX_EDIT_DISTANCE
    )
    if sum(map(abs, deltas)) <= MAX_EDIT_DISTANCE
]


def find_fuzzy_matches(
    probes: DataFrame, targets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return all `probe` and `target` pairs within two edits, with their Levenshtein `distance`.

    Each blocking key of a target omits two of its segments. A probe is keyed the same way for
    every possible length of those two segments. The number of keys per string is independent of
    its length.
    """
    probe_keys = _generate_blocking_keys(
        probes.select(*group_cols, "probe").distinct(), "probe", _LENGTH_DELTAS
    )
    target_keys = _generate_blocking_keys(
        targets.select(*group_cols, "target").distinct(), "target", [(0, 0)]
    )
    return (
        _shuffle_join(probe_keys, target_keys, [*group_cols, "remainder"])
        .selectExpr(
            *group_cols,
            "probe",
            "target",
            f"levenshtein(probe, target, {MAX_EDIT_DISTANCE}) distance",
        )
        .filter("distance >= 0")
        .distinct()
    )


def join_on_single_typo(
    probes: DataFrame,
    targets: DataFrame,
    group_cols: Sequence[str],
    id_cols: tuple[str, str],
    width: int,
) -> DataFrame:
    """Join rows whose identifiers, both `width` characters long, differ by a single typo.

    `slip` holds the typo type: `digit` for a substitution or `swap` for an adjacent transposition.
    The blocking key masks only the typo, so the alphabet size bounds each block.
    """

    def add_typo_keys(df: DataFrame, column: str) -> DataFrame:
        char = f"substr({column}, at, 1)"
        next_char = f"substr({column}, at + 1, 1)"
        sorted_pair = f"least({char}, {next_char}) || greatest({char}, {next_char})"
        masked = f"IF(slip = 'digit', {next_char}, {sorted_pair})"
        return (
            df.filter(length(column) == width)
            .selectExpr("*", f"explode(sequence(1, {width})) AS at")
            .selectExpr("*", "explode(array('digit', 'swap')) AS slip")
            .filter(f"slip = 'digit' OR at < {width}")
            .selectExpr(
                "*",
                f"left({column}, at - 1) || {masked} || substr({column}, at + 2) AS rest",
            )
        )

    probe_col, target_col = id_cols
    pairs = _shuffle_join(
        add_typo_keys(probes, probe_col),
        add_typo_keys(targets, target_col),
        [*group_cols, "slip", "at", "rest"],
    )
    return pairs.filter(f"{probe_col} != {target_col}").drop("at", "rest")


def _shuffle_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Force a sort-merge join instead of a broadcast: Spark's size estimates ignore key fan-out."""
    return left.join(right.hint("merge"), keys)


def _generate_blocking_keys(
    df: DataFrame, column: str, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Hash each string without segments `i` and `j`, adjusting their lengths by `length_deltas`."""

    def build_inline_expr(values: Sequence[tuple]) -> str:
        return f"inline(array({', '.join(f'struct{value}' for value in values)}))"

    def get_offset(segment: str) -> str:
        return f"int(({segment}) * size DIV {_NUM_SEGMENTS})"

    prefix = f"left({column}, {get_offset('i')})"
    middle = f"substr({column}, {get_offset('i + 1')} + grown_i + 1, {get_offset('j')} - {get_offset('i + 1')})"
    suffix = f"substr({column}, {get_offset('j + 1')} + grown_i + grown_j + 1)"
    return (
        df.repartition(task_count(df.sparkSession), *df.columns)
        .selectExpr("*", f"{build_inline_expr(length_deltas)} AS (grown_i, grown_j)")
        .selectExpr("*", f"length({column}) - grown_i - grown_j AS size")
        .selectExpr("*", f"{build_inline_expr(_OMITTED_SEGMENTS)} AS (i, j)")
        .selectExpr(
            *df.columns,
            f"xxhash64(size, i, j, {prefix}, {middle}, {suffix}) AS remainder",
        )
    )
