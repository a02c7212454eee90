"""Map raw source values to the canonical values in the company data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from eventlake.functions.text import normalize_text, quoted
from eventlake.sources.lake import Lake
from eventlake.sources.schemas import RECORD_KEY

UNKNOWN = "unknown"
CODED_LEAD_FIELDS = ("country", "industry", "lead_status")


def canonicalize_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each lead snapshot with canonical values and a count of its unmapped values."""
    lake = Lake(spark, data_dir, out_dir)
    snapshots = (
        lake.bronze("leads_raw").select(*RECORD_KEY, *CODED_LEAD_FIELDS).distinct()
    )
    return canonicalize(
        snapshots,
        lake.read("data_dictionary"),
        *CODED_LEAD_FIELDS,
        count_into="n_unlisted",
    )


def canonicalize(
    df: DataFrame, dictionary: DataFrame, *fields: str, count_into: str | None = None
) -> DataFrame:
    """Replace each field with its canonical value, or ``unknown`` if it is null or unmapped.

    Matching ignores case and leading or trailing spaces. Spark broadcasts the dictionary if it is
    small enough.
    """
    joined_df = df
    for field in fields:
        lookup_df = dictionary.filter(col("field_name") == field).select(
            col("raw_value").alias(f"_raw_{field}"),
            col("canonical_value").alias(f"_canonical_{field}"),
        )
        joined_df = joined_df.join(
            lookup_df, normalize_text(field) == col(f"_raw_{field}"), "left"
        )
    output_cols = df.columns
    if count_into:
        unmapped_flags = [
            col(field).isNotNull() & col(f"_canonical_{field}").isNull()
            for field in fields
        ]
        joined_df = joined_df.withColumn(
            count_into, sum(flag.cast("int") for flag in unmapped_flags)
        )
        output_cols = [*output_cols, count_into]
    canonical_cols = {
        field: coalesce(f"_canonical_{field}", lit(UNKNOWN)) for field in fields
    }
    return joined_df.withColumns(canonical_cols).select(*map(quoted, output_cols))
