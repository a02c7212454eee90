"""Validated merges into Gold: only rows that pass the table's data quality rules are merged."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from eventlake.operators.expectations import Rule, RuleMetrics, broken_rules
from eventlake.operators.joins import skew_safe_lookup
from eventlake.plans.gold import activities, campaigns, leads
from eventlake.plans.gold.events import EVENT_KEY, union_events
from eventlake.session import cached, create_literal_df, union_all
from eventlake.sources.bronze import Increment
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import RECORD_KEY
from eventlake.sources.tables import StagedWrite, publish

QUARANTINE, BLOCK = "quarantine", "block"
BLOCKED_WRITES = "alerts/blocked_writes"
BROKEN_RULES = "broken_rules"


@dataclass(frozen=True)
class ForeignKeyRule:
    """Requires ``column`` to match a Gold table's ``id_column`` where ``applies`` is true."""

    name: str
    column: str
    table: str
    id_column: str
    applies: str = "true"


@dataclass(frozen=True)
class MergeTarget:
    """A Gold table, with callables to get its next increment, extract its rows and merge them."""

    table: str
    key: Sequence[str]
    increment: Callable[[Lake, str | None], Increment]
    offers: Callable[[Mapping[str, DataFrame]], DataFrame]
    merge: Callable[[Lake, DataFrame, Increment], list[StagedWrite]]


@dataclass(frozen=True)
class MergeOutcome:
    n_offered: int
    n_failed: int
    blocked: bool


MERGE_TARGETS = {
    "leads": MergeTarget(
        leads.CURRENT_LEADS,
        RECORD_KEY,
        leads.lead_increment,
        lambda source_dfs: source_dfs["leads_raw"],
        leads.draft_snapshots,
    ),
    "campaigns": MergeTarget(
        campaigns.CAMPAIGNS,
        RECORD_KEY,
        campaigns.campaign_increment,
        lambda source_dfs: source_dfs["campaigns_raw"],
        campaigns.draft_snapshots,
    ),
    "activities": MergeTarget(
        activities.ACTIVITIES,
        EVENT_KEY,
        activities.activity_increment,
        lambda source_dfs: union_events(*source_dfs.values()),
        activities.draft_events,
    ),
}


def guarded_merge(
    lake: Lake,
    target: MergeTarget,
    rules: Sequence[Rule | ForeignKeyRule],
    on_failure: str = QUARANTINE,
    until: str | None = None,
) -> MergeOutcome:
    """Validate the next increment and all quarantined rows, then merge the valid rows.

    Invalid rows are written to ``quarantine/<table>`` with the rules they violate, and published in
    the same step as the merge. With ``on_failure=BLOCK``, any failure publishes only an alert, and
    the next run retries the same rows. Row counts are observed during the write.
    """
    if on_failure not in (QUARANTINE, BLOCK):
        raise ValueError(f"A failure can {QUARANTINE} or {BLOCK}, but not {on_failure}")
    increment = target.increment(lake, until)
    quarantine_table = lake.table(f"quarantine/{target.table}")
    input_dfs = [target.offers(increment.rows)]
    if quarantine_table.exists:
        input_dfs.append(quarantine_table.read().drop(BROKEN_RULES))
    candidates_df = union_all(input_dfs).dropDuplicates(list(target.key))
    enriched_df, row_rules = _resolve_foreign_keys(lake, candidates_df, rules)
    lookup_cols = enriched_df.columns[len(candidates_df.columns) :]

    metrics = RuleMetrics(row_rules)
    is_invalid = size(BROKEN_RULES) > 0
    with cached(
        enriched_df.withColumn(BROKEN_RULES, broken_rules(row_rules))
    ) as checked_df:
        staged_writes = [
            quarantine_table.draft(
                metrics.watch(checked_df).filter(is_invalid).drop(*lookup_cols)
            )
        ]
        if metrics.n_failed and on_failure == BLOCK:
            _record_blocked_write(lake, target.table, metrics)
            return MergeOutcome(metrics.n_rows, metrics.n_failed, blocked=True)
        if not increment.is_idle or metrics.n_failed < metrics.n_rows:
            valid_df = checked_df.filter(~is_invalid).drop(BROKEN_RULES, *lookup_cols)
            staged_writes = [*target.merge(lake, valid_df, increment), *staged_writes]
    publish(staged_writes)
    return MergeOutcome(metrics.n_rows, metrics.n_failed, blocked=False)


def _resolve_foreign_keys(
    lake: Lake, df: DataFrame, rules: Sequence[Rule | ForeignKeyRule]
) -> tuple[DataFrame, list[Rule]]:
    """Look up each foreign key in its published table and convert its rule to a row-level rule."""
    row_rules = []
    for index, rule in enumerate(rules):
        if isinstance(rule, ForeignKeyRule):
            parent_table = lake.table(rule.table)
            flag_col = f"_is_known_{index}"
            if parent_table.exists:
                parent_keys_df = (
                    parent_table.read()
                    .select(col(rule.id_column).alias(rule.column))
                    .distinct()
                )
                df = skew_safe_lookup(
                    df, parent_keys_df.withColumn(flag_col, lit(True)), rule.column
                )
            rule = Rule(
                rule.name, flag_col if parent_table.exists else "false", rule.applies
            )
        row_rules.append(rule)
    return df, row_rules


def _record_blocked_write(lake: Lake, table_name: str, metrics: RuleMetrics) -> None:
    now = datetime.now(timezone.utc)
    alert_row = (
        table_name,
        metrics.n_rows,
        metrics.n_failed,
        sorted(metrics.failures),
        now,
    )
    col_names = ["table_name", "n_offered", "n_failed", BROKEN_RULES, "raised_at"]
    count_cols = {name: col(name).cast("bigint") for name in ("n_offered", "n_failed")}
    # Use a separate alerts table per target, because targets are merged concurrently.
    alerts_table = lake.table(f"{BLOCKED_WRITES}/{table_name}")
    alerts_table.append(
        create_literal_df(lake.spark, col_names, [alert_row]).withColumns(count_cols)
    )
