"""Train the lead match model on per-field agreement levels and score candidate pairs.

Blocking avoids all-pairs comparison within a block. Each lead is paired only with its block's
representative (the smallest lead id), and representatives are paired when their values are one edit
apart. This gives the same connectivity as all-pairs comparison, while the number of pairs grows
linearly with the number of leads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    exists,
    exp,
    explode,
    levenshtein,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
)

from eventlake.functions.text import match_digits, match_text
from eventlake.operators.joins import skew_safe_lookup
from eventlake.operators.near_match import find_one_edit_pairs
from eventlake.plans.identity import match_model
from eventlake.plans.identity.match_model import (
    COMMON,
    DIFFERENT,
    EQUAL,
    FIELDS,
    LEVELS,
    MISSING,
    TYPO,
    MatchModel,
)
from eventlake.session import cached, create_literal_df, materialize, union_all
from eventlake.sources.lake import Lake

MODEL_PATH = "models/lead_matching"

# Leads are candidates if they agree, up to a typo, on every field (one or two) of any rule.
BLOCKING_RULES = (
    ("email",),
    ("phone",),
    ("full_name", "email"),
    ("full_name", "phone"),
    ("full_name", "company"),
)
FUZZY_MATCH_FIELDS = ("full_name", "email")

# A value shared by more than this many leads is considered common.
COMMON_VALUE_THRESHOLD = 10


def learn_lead_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Sequence[Sequence[str]] = BLOCKING_RULES,
) -> DataFrame:
    """Fit and store a weight for each agreement level, and score the candidate pairs."""
    lake = Lake(spark, data_dir, out_dir)
    return train_and_score_matches(lake, lake.bronze("leads_raw"), rules)


def train_and_score_matches(
    lake: Lake, snapshots: DataFrame, rules: Sequence[Sequence[str]] = BLOCKING_RULES
) -> DataFrame:
    """Fit and save the model, and publish candidate pairs with levels and ``match_probability``.

    All historical values of a lead are compared, and each field gets its best agreement level.
    """
    values = materialize(_values(snapshots), "lead-values")
    fuzzy_values = values.filter(col("field").isin(*FUZZY_MATCH_FIELDS))
    near_matches = materialize(
        find_one_edit_pairs(fuzzy_values, ["field"], "value"), "spellings"
    )
    leads = materialize(_collect_values_per_lead(values, near_matches), "leads")
    with cached(
        _with_agreement_levels(
            _generate_candidate_pairs(leads, near_matches, rules), leads
        )
    ) as pairs:
        pattern_counts = (
            pairs.groupBy(*[f"{field}_level" for field in FIELDS]).count().collect()
        )
        model = match_model.fit(
            {tuple(levels): count for *levels, count in pattern_counts}
        )
        weight_rows = [(*feature, weight) for feature, weight in model.weights.items()]
        weights_df = create_literal_df(
            lake.spark, ["field_name", "level", "weight"], weight_rows
        )
        lake.table(MODEL_PATH).overwrite(
            weights_df.withColumn("intercept", lit(model.intercept))
        )
        return lake.publish("gold/lead_match_probabilities", _score_pairs(pairs, model))


def _values(snapshots: DataFrame) -> DataFrame:
    """Return ``(source_id, field, value, n_holders)`` with values normalized for matching."""
    normalized_columns = [
        (match_digits if f == "phone" else match_text)(f).alias(f) for f in FIELDS
    ]
    values = (
        snapshots.unpivot("source_id", normalized_columns, "field", "value")
        .dropna()
        .distinct()
    )
    value_counts = values.groupBy("field", "value").agg(F.count("*").alias("n_holders"))
    return skew_safe_lookup(values, value_counts, ["field", "value"], "inner")


def _collect_values_per_lead(values: DataFrame, near_matches: DataFrame) -> DataFrame:
    """Collect each lead's values per field: ``all``, ``rare`` and ``like`` (shared or near match)."""
    near_match_flags = near_matches.select(
        "field", "value", lit(True).alias("has_neighbour")
    ).distinct()
    conditions = {
        "all": lit(True),
        "rare": col("n_holders") <= COMMON_VALUE_THRESHOLD,
        "like": (col("n_holders") > 1) | col("has_neighbour"),
    }

    def collect_field_values(field: str) -> Column:
        field_value = when(col("field") == field, col("value"))
        return struct(
            *[
                collect_list(when(cond, field_value)).alias(name)
                for name, cond in conditions.items()
            ]
        )

    grouped = skew_safe_lookup(values, near_match_flags, ["field", "value"]).groupBy(
        "source_id"
    )
    return grouped.agg(*[collect_field_values(field).alias(field) for field in FIELDS])


def _generate_candidate_pairs(
    leads: DataFrame, near_matches: DataFrame, rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Return ``(left_id, right_id)`` for representative-member and near-match representative pairs."""
    block_key = ["field_0", "value_0", "field_1", "value_1"]

    def apply_blocking_rule(fields: Sequence[str]) -> DataFrame:
        if len(fields) not in (1, 2):
            raise ValueError("A rule has one field or two")
        df = leads.withColumns(dict.fromkeys(block_key, lit("")))
        for i, field in enumerate(fields):
            df = df.withColumn(f"field_{i}", lit(field))
            df = df.withColumn(f"value_{i}", explode(col(field)["like"]))
        return df.select(*block_key, col("source_id").alias("right_id"))

    members = union_all(map(apply_blocking_rule, rules))
    blocks = materialize(
        members.groupBy(block_key).agg(F.min("right_id").alias("left_id")), "groups"
    )

    def expand_near_matches(field_index: int) -> DataFrame:
        field_col, value_col = block_key[2 * field_index : 2 * field_index + 2]
        variants = blocks.join(
            near_matches.toDF(field_col, value_col, "neighbour"), [field_col, value_col]
        )
        return blocks.unionByName(
            variants.drop(value_col).withColumnRenamed("neighbour", value_col)
        )

    # Expand the left side with near matches of the first value, and the right with the second's.
    right_blocks = expand_near_matches(1).withColumnRenamed("left_id", "right_id")
    pairs = (
        expand_near_matches(0)
        .join(right_blocks, block_key)
        .unionByName(members.join(blocks, block_key))
    )
    return pairs.filter("left_id < right_id").select("left_id", "right_id").distinct()


def _with_agreement_levels(pairs: DataFrame, leads: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        side_df = leads.select(
            col("source_id").alias(f"{side}_id"), struct(*FIELDS).alias(side)
        )
        pairs = pairs.join(side_df, f"{side}_id")

    def get_agreement_level(field: str) -> Column:
        left_values, right_values = (
            col(side)[field]["all"] for side in ("left", "right")
        )
        is_near_match = exists(
            left_values,
            lambda a: exists(right_values, lambda b: levenshtein(a, b, 1) == 1),
        )
        return (
            when(arrays_overlap(col("left")[field]["rare"], right_values), EQUAL)
            .when(is_near_match if field in FUZZY_MATCH_FIELDS else lit(False), TYPO)
            .when(arrays_overlap(left_values, right_values), COMMON)
            .when((size(left_values) > 0) & (size(right_values) > 0), DIFFERENT)
            .otherwise(MISSING)
        )

    return pairs.select(
        "left_id",
        "right_id",
        *[get_agreement_level(f).alias(f"{f}_level") for f in FIELDS],
    )


def _score_pairs(pairs: DataFrame, model: MatchModel) -> DataFrame:
    def lookup_weight(field: str) -> Column:
        weights = [model.weights[field, level] for level in LEVELS]
        return map_from_arrays(lit(list(LEVELS)), lit(weights))[col(f"{field}_level")]

    log_odds = model.intercept + sum(map(lookup_weight, FIELDS))
    return pairs.withColumns(
        {"match_weight": log_odds, "match_probability": 1 / (1 + exp(-log_odds))}
    )
