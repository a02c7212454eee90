"""Run the steps of a refresh with pre-publish validation, retries and logging."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from eventlake.operators.expectations import ExpectationFailed, validate_unique_key
from eventlake.plans.marts.freshness import FAILED, SUCCEEDED, log_refreshes
from eventlake.session import (
    run_concurrently,
    create_literal_df,
    create_empty_df,
    union_all,
)
from eventlake.sources.lake import HISTORY_DIR, Lake
from eventlake.sources.schemas import LONG, TEXT, TIMESTAMP, struct
from eventlake.sources.tables import StagedWrite, publish

log = logging.getLogger(__name__)

GOLD, MART = "gold", "mart"
NAMESPACES = {GOLD: "gold", MART: "marts"}

RUN_LOG_SCHEMA = struct(table_name=TEXT, layer=TEXT, n_rows=LONG, finished_at=TIMESTAMP)
FAILURE_LOG_SCHEMA = struct(
    table_name=TEXT, layer=TEXT, error=TEXT, failed_at=TIMESTAMP
)


class RefreshFailed(RuntimeError):
    """Raised when steps fail, leaving their tables at the last good version."""


@dataclass(frozen=True)
class Step:
    """A task that refreshes one table.

    ``publish`` updates the table and may return its row count. ``reads`` lists its upstream tables.
    """

    table: str
    layer: str
    publish: Callable[[], int | None]
    reads: Sequence[str] = ()


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for a step, with exponential backoff. Data quality failures are not retried."""

    attempts: int = 3
    first_pause_seconds: float = 5.0


def checked_step(
    lake: Lake,
    layer: str,
    table: str,
    draft: Callable[[], Sequence[StagedWrite]],
    key: Sequence[str],
    nullable: Sequence[str] = (),
    reads: Sequence[str] = (),
    counted: bool = True,
) -> Step:
    """Build a step that validates the key of ``table``, then publishes the writes ``draft`` staged.

    Counting rows opens every file of the table, so steps that run on each micro-batch skip it.
    """
    name = f"{NAMESPACES[layer]}/{table}"

    def validate_and_publish() -> int | None:
        staged_writes = draft()
        table_paths = [lake.path(name), lake.path(f"{HISTORY_DIR}/{name}")]
        if staged_dfs := [
            write.read() for write in staged_writes if write.table.path in table_paths
        ]:
            validate_unique_key(union_all(staged_dfs), key, nullable)
        publish(staged_writes)
        return lake.output(name).count() if counted else None

    return Step(table, layer, validate_and_publish, reads)


def run_steps(
    lake: Lake,
    phases: Sequence[Sequence[Step]],
    retry_policy: RetryPolicy = RetryPolicy(),
    strict: bool = False,
) -> DataFrame:
    """Run the phases in order and the steps within each concurrently, logging every outcome."""
    started_at = datetime.now(timezone.utc)
    published = []
    failed = []

    def run_step(step: Step) -> None:
        failed_upstream = sorted(set(step.reads) & {table for table, *_ in failed})
        try:
            if failed_upstream:
                raise RefreshFailed(
                    f"Not built, because {', '.join(failed_upstream)} failed"
                )
            n_rows = _run_with_retries(step, retry_policy)
            published.append(
                (step.table, step.layer, n_rows, datetime.now(timezone.utc))
            )
        except Exception as error:
            log.exception("%s keeps its last good version", step.table)
            failed.append(
                (step.table, step.layer, str(error), datetime.now(timezone.utc))
            )

    for steps in phases:
        run_concurrently(lake.spark, [partial(run_step, step) for step in steps])

    outcomes = [(entry, SUCCEEDED) for entry in published] + [
        (entry, FAILED) for entry in failed
    ]
    log_refreshes(
        lake,
        [
            (table, ended_at, status)
            for (table, layer, _, ended_at), status in outcomes
            if layer == MART
        ],
    )
    run_log = create_empty_df(lake.spark, RUN_LOG_SCHEMA)
    if published:
        run_log = run_log.union(
            create_literal_df(lake.spark, RUN_LOG_SCHEMA.names, published)
        )
    full_log = lake.table("logs/refreshes").append(run_log).read()
    if failed:
        lake.table("alerts/failed_steps").append(
            create_literal_df(lake.spark, FAILURE_LOG_SCHEMA.names, failed)
        )
        if strict:
            raise RefreshFailed(
                f"Not refreshed: {', '.join(table for table, *_ in failed)}"
            )
    return full_log.filter(col("finished_at") >= lit(started_at))


def _run_with_retries(step: Step, retry_policy: RetryPolicy) -> int:
    for attempt in range(retry_policy.attempts - 1):
        try:
            return step.publish()
        except ExpectationFailed:
            raise
        except Exception:
            log.warning("%s failed and will be tried again", step.table, exc_info=True)
            time.sleep(retry_policy.first_pause_seconds * 2**attempt)
    return step.publish()
