"""Impute missing lead firmographics from other leads with the same email domain or company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    substring_index,
    when,
)

from eventlake.functions.text import normalize_text, match_text
from eventlake.operators.joins import skew_safe_lookup
from eventlake.plans.gold.leads import current_leads_table, draft_current_leads
from eventlake.session import cached
from eventlake.sources.lake import Lake
from eventlake.sources.tables import publish

FIELDS = ("company", "industry", "employees")

# A domain maps to a company only if at least this many of its leads report that company, and they
# are a majority of those that report one.
MIN_VOTES = 2


def enrich_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each lead's company, industry and size, imputing missing values from related leads.

    The table is keyed by lead, and ``inferred`` lists the imputed fields. Gold keeps the reported
    values.
    """
    lake = Lake(spark, data_dir, out_dir)
    publish(draft_current_leads(lake))
    leads = current_leads_table(lake).read()
    data_dictionary = lake.read("data_dictionary")
    with cached(extract_reported_values(leads, data_dictionary)) as reported:
        return (
            lake.keyed_table("marts/enriched_leads", "source_id")
            .overwrite(impute_firmographics(reported))
            .read()
        )


def extract_reported_values(leads: DataFrame, data_dictionary: DataFrame) -> DataFrame:
    """Return each lead's email domain and reported values, nulling empty, unmapped or invalid ones."""
    industries = data_dictionary.filter(col("field_name") == "industry")
    email = normalize_text("email")
    domain = when(email.contains("@"), nullif(substring_index(email, "@", -1), lit("")))
    return leads.join(
        industries, match_text("industry") == col("raw_value"), "left"
    ).select(
        "source_id",
        domain.alias("domain"),
        match_text("company").alias("company"),
        col("canonical_value").alias("industry"),
        when(col("employees") >= 1, col("employees")).alias("employees"),
    )


def impute_firmographics(reported: DataFrame) -> DataFrame:
    """Impute company from the email domain, then industry and size from the company.

    Modes are computed from reported values only, never from imputed ones.
    """
    has_majority = (col("votes") >= MIN_VOTES) & (2 * col("votes") > col("voters"))
    imputed = _fill_missing(
        reported,
        _compute_group_mode(reported, "domain", "company").filter(has_majority),
        "domain",
        "company",
    )
    for field in ("industry", "employees"):
        imputed = _fill_missing(
            imputed, _compute_group_mode(reported, "company", field), "company", field
        )
    inferred_fields = array_compact(array(*[f"inferred_{field}" for field in FIELDS]))
    return imputed.select("source_id", *FIELDS, inferred_fields.alias("inferred"))


def _compute_group_mode(reported: DataFrame, group_key: str, field: str) -> DataFrame:
    """Return each group's mode as ``guess``, with vote counts. Ties go to the smallest value."""
    counts = (
        reported.dropna(subset=[group_key, field]).groupBy(group_key, field).count()
    )
    return counts.groupBy(group_key).agg(
        F.min(struct(-col("count"), field))[field].alias("guess"),
        F.max("count").alias("votes"),
        F.sum("count").alias("voters"),
    )


def _fill_missing(
    leads: DataFrame, modes: DataFrame, group_key: str, field: str
) -> DataFrame:
    is_imputed = col(field).isNull() & col("guess").isNotNull()
    updates = {
        f"inferred_{field}": when(is_imputed, field),
        field: coalesce(field, "guess"),
    }
    return (
        skew_safe_lookup(leads, modes.select(group_key, "guess"), group_key)
        .withColumns(updates)
        .drop("guess")
    )
