"""Data quality rules that rows must pass before a table is published."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)


class ExpectationFailed(ValueError):
    """Raised when rows violate a data quality rule and cannot be published."""


@dataclass(frozen=True)
class Rule:
    """A data quality rule: ``holds`` must be true (not null) wherever ``applies`` is true.

    Both conditions can be Columns or SQL expression strings.
    """

    name: str
    holds: Column | str
    applies: Column | str = "true"

    def is_relevant(self) -> Column:
        return _is_true(self.applies)

    def is_broken(self) -> Column:
        return self.is_relevant() & ~_is_true(self.holds)


class RuleMetrics:
    """Collects row and failure counts during a write, without an extra pass over the data."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation to ``df``. Counts are available once an action completes."""
        counts = [F.count("*"), count_if(size(broken_rules(self._rules)) > 0)]
        counts += [count_if(rule.is_broken()) for rule in self._rules]
        return df.observe(
            self._observation, *[n.alias(str(i)) for i, n in enumerate(counts)]
        )

    @property
    def n_rows(self) -> int:
        return self._counts["0"]

    @property
    def n_failed(self) -> int:
        return self._counts["1"]

    @property
    def failures(self) -> dict[str, int]:
        """The number of failing rows per rule, omitting rules with no failures."""
        counts = {
            rule.name: self._counts[str(i)]
            for i, rule in enumerate(self._rules, start=2)
        }
        return {name: count for name, count in counts.items() if count}

    def require_no_failures(self) -> None:
        if self.n_failed:
            raise ExpectationFailed(
                f"{self.n_failed} of {self.n_rows} rows fail: {self.failures}"
            )

    @cached_property
    def _counts(self) -> dict[str, int]:
        return self._observation.get


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return an array column with the names of the rules that each row violates."""
    names = array(*[when(rule.is_broken(), rule.name) for rule in rules])
    return array_compact(names.cast("array<string>"))


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(rule_name, n_rows, n_failed, passed)`` for every rule, in one pass over ``df``."""
    rule_results = [
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(rule.is_relevant()).alias("n_rows"),
            count_if(rule.is_broken()).alias("n_failed"),
        )
        for rule in rules
    ]
    report_df = df.agg(array(*rule_results).alias("outcomes")).select(
        inline("outcomes")
    )
    return report_df.withColumn("passed", col("n_failed") == 0)


def validate_unique_key(
    df: DataFrame, key_cols: Sequence[str], nullable: Sequence[str] = ()
) -> int:
    """Raise if the key has duplicates, or nulls in any column not listed in ``nullable``.

    Returns the row count, which the check computes anyway.
    """
    is_invalid = col("count") > 1
    for name in set(key_cols) - set(nullable):
        is_invalid |= col(name).isNull()
    n_rows, n_invalid = (
        df.groupBy(*key_cols).count().agg(F.sum("count"), count_if(is_invalid)).first()
    )
    if n_invalid:
        raise ExpectationFailed(
            f"{n_invalid} values of the key ({', '.join(key_cols)}) are repeated or null"
        )
    return n_rows or 0


def _is_true(condition: Column | str) -> Column:
    return (expr(condition) if isinstance(condition, str) else condition).eqNullSafe(
        True
    )
