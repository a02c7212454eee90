"""Per-team extracts of the current leads.

Each extract contains only the data its team is authorized to see. Access control on the output
directories is left to the storage system.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, sha2

from eventlake.functions.text import normalize_text
from eventlake.plans.gold.records import current
from eventlake.session import cached, run_concurrently, union_all
from eventlake.sources.lake import Lake

ColumnPolicy = Mapping[str, Callable[[str], Column]]


def pseudonym(name: str) -> Column:
    """Pseudonymize an email column with a deterministic hash, so equal addresses still match."""
    return sha2(normalize_text(name), 256)


def domain_only(name: str) -> Column:
    """Mask an email address, replacing everything before the last ``@`` with ``***``."""
    domain = regexp_extract(name, r"@[^@]*\z", 0)
    return concat(lit("***"), domain)


TERRITORY_GRANTS = {
    "bi": ("amer", "emea", "apac"),
    "ml": ("amer", "apac"),
    "ai": ("emea",),
}

# Policies are allowlists: unlisted columns are excluded from the team's extract.
COLUMN_POLICIES: Mapping[str, ColumnPolicy] = {
    "bi": {"company": col, "email": domain_only},
    "ml": {"company": col, "email": pseudonym},
    "ai": {"company": col, "full_name": col, "phone": col, "email": col},
}
_RESTRICTED_COLUMNS = ("company", "full_name", "phone", "email")


def team_row_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grants: Mapping[str, Sequence[str]] = TERRITORY_GRANTS,
) -> DataFrame:
    """Write, for each team, the leads whose current territory exactly matches one of its grants."""
    lake = Lake(spark, data_dir, out_dir)
    with cached(
        current(lake.bronze("leads_raw"), "territory", "company", "lead_status")
    ) as leads:
        extracts = {
            team: leads.filter(col("territory").isin(list(territories)))
            for team, territories in grants.items()
        }
        return _publish_extracts(lake, "territory_leads", extracts).select(
            "team", *leads.columns
        )


def team_column_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policies: Mapping[str, ColumnPolicy] = COLUMN_POLICIES,
) -> DataFrame:
    """Write all current leads for each team, with PII columns kept, masked or dropped by policy."""
    lake = Lake(spark, data_dir, out_dir)
    with cached(current(lake.bronze("leads_raw"), *_RESTRICTED_COLUMNS)) as leads:
        extracts = {
            team: leads.select(
                "source_id",
                *[transform(name).alias(name) for name, transform in policy.items()],
            )
            for team, policy in policies.items()
        }
        published = _publish_extracts(lake, "masked_leads", extracts)
    return published.select(
        "team", *[name for name in leads.columns if name in published.columns]
    )


def _publish_extracts(
    lake: Lake, name: str, extracts: Mapping[str, DataFrame]
) -> DataFrame:
    """Write each team's extract to its own directory and return the union of the written tables."""

    def publish_extract(team: str) -> DataFrame:
        published = lake.publish(f"extracts/{team}/{name}", extracts[team])
        return published.withColumn("team", lit(team))

    return union_all(
        run_concurrently(
            lake.spark, [partial(publish_extract, team) for team in extracts]
        )
    )
