"""Full bill and enrollment audits, with each non-skewed scope reconciled in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tieout.operators.columns import union_by_name
from tieout.operators.skew import find_skewed_keys, make_repartitioner, left_in_place
from tieout.plans.audits.reconciliation import Reconciliation
from tieout.schemas import HR_EXTRACTS, LANDING_TABLES, SCOPE_KEYS
from tieout.session import tuned

# Lets a join skip the shuffle when both sides are partitioned by a subset of the join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class ScopedReconciliation(Reconciliation):
    """A reconciliation for reports with every column, whose wide rows are expensive to shuffle.

    The scope is part of every key, so the raw inputs of a non-skewed scope are shuffled only
    once. A scope with too many rows for one task is partitioned by member instead.
    """

    def stored_audits(self) -> list[DataFrame]:
        tables, join_condition = self.tables, struct(*SCOPE_KEYS) == col("crowded")
        table_names = [
            *HR_EXTRACTS,
            *(LANDING_TABLES[p.benefit] for p in self.profiles),
            "rate_cards",
        ]
        results = []
        skewed_scopes = find_skewed_keys(
            SCOPE_KEYS, *(tables[name] for name in table_names)
        )
        if skewed_scopes is not None:
            skewed_tables = tables.narrowed(
                table_names, lambda df: df.join(skewed_scopes, join_condition, "semi")
            )
            results.append(
                Reconciliation(skewed_tables, *self.profiles).stored_audits()
            )
            tables = tables.narrowed(
                table_names, lambda df: df.join(skewed_scopes, join_condition, "anti")
            )
        repartition = make_repartitioner(
            *(tables[name] for name in table_names), crowded=False
        )
        partitioned = tables.narrowed(
            table_names, lambda df: repartition(df, SCOPE_KEYS)
        )
        with tuned(tables.spark, _COPARTITIONED_JOIN_CONF):
            results.append(
                _CopartitionedReconciliation(
                    partitioned, *self.profiles
                ).stored_audits()
            )
        return [union_by_name(*audit_parts) for audit_parts in zip(*results)]


class _CopartitionedReconciliation(Reconciliation):
    """A reconciliation over tables that are already partitioned by scope, with no skewed scopes."""

    _crowded = None
    _gather = staticmethod(left_in_place)
