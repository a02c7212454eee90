"""Fuzzy matching of leads within a company, allowing one edit in names and emails.

Every pair within a company is a candidate, but no cross join is needed. Near matches are found
among distinct values first, and leads are then paired by equi-joins that yield only true matches.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from eventlake.functions.text import match_digits, match_text
from eventlake.operators.joins import skew_safe_lookup
from eventlake.operators.near_match import find_one_edit_pairs
from eventlake.operators.snapshots import newest
from eventlake.session import materialize, union_all

# Score contribution of each matching field. A pair must match on at least two fields.
WEIGHTS = {"full_name": 4, "email": 4, "phone": 6}


def profiles(leads: DataFrame) -> DataFrame:
    """Return each lead's latest name, email, phone and company, normalized for matching."""
    fields = leads.select("source_id", "event_timestamp", "company", *WEIGHTS)
    return newest(fields, ["source_id"], ["event_timestamp"]).select(
        "source_id",
        *[match_text(name).alias(name) for name in ("company", "full_name", "email")],
        match_digits("phone").alias("phone"),
    )


def typo_links(people: DataFrame) -> DataFrame:
    """Return edges between same-company ``profiles`` with names and emails within one edit.

    Leads with identical company, name and email already share a contact, so they are deduplicated.
    """
    fields = ["company", "full_name", "email"]
    people = (
        people.dropna(subset=fields)
        .groupBy(fields)
        .agg(F.min("source_id").alias("source_id"))
    )
    name_pairs = _find_near_spellings(people, "full_name")
    candidates = materialize(
        _filter_match_candidates(people, "full_name", name_pairs), "suspects"
    )
    near_matches = {
        "full_name": name_pairs,
        "email": _find_near_spellings(candidates, "email"),
    }
    return _find_agreeing_pairs(candidates, "full_name", "email", near_matches)


def score_matches(leads: DataFrame) -> DataFrame:
    """Return ``(left_id, right_id, score)`` for same-company leads matching on two or more fields."""
    people = materialize(profiles(leads).dropna(subset="company"), "profiles")
    name_pairs = _find_near_spellings(people, "full_name")
    # Every match includes the name or the phone, so only those candidates need an email comparison.
    candidate_dfs = [
        _filter_match_candidates(people, "full_name", name_pairs),
        _filter_match_candidates(people, "phone"),
    ]
    candidates = materialize(union_all(candidate_dfs).distinct(), "suspects")
    near_matches = {
        "full_name": name_pairs,
        "email": _find_near_spellings(candidates, "email"),
    }

    matches = union_all(
        _find_agreeing_pairs(candidates, *fields, near_matches).withColumns(
            {f: lit(WEIGHTS[f]) for f in fields}
        )
        for fields in combinations(WEIGHTS, 2)
    )
    score = sum(coalesce(F.max(field), lit(0)) for field in WEIGHTS)
    return matches.groupBy("left_id", "right_id").agg(score.alias("score"))


def _find_near_spellings(people: DataFrame, field: str) -> DataFrame:
    return materialize(find_one_edit_pairs(people, ["company"], field), "spellings")


def _filter_match_candidates(
    people: DataFrame, field: str, near_pairs: DataFrame | None = None
) -> DataFrame:
    """Keep leads whose ``field`` is duplicated within their company or appears in ``near_pairs``."""
    join_key = ["company", field]
    occurrences = (
        people.select(join_key)
        if near_pairs is None
        else people.select(join_key).union(near_pairs.select(join_key))
    )
    duplicate_keys = (
        occurrences.dropna().groupBy(join_key).count().filter(col("count") > 1)
    )
    return skew_safe_lookup(people, duplicate_keys, join_key, "left_semi")


def _find_agreeing_pairs(
    people: DataFrame,
    left_field: str,
    right_field: str,
    near_matches: Mapping[str, DataFrame],
) -> DataFrame:
    """Return ``(left_id, right_id)`` for same-company leads that match on both fields.

    The left side is expanded with the near matches of ``left_field``, and the right side with
    those of ``right_field``. Two leads then share a join key if and only if they match.
    """
    join_key = ["company", left_field, right_field]
    non_null_df = people.select("source_id", *join_key).dropna()

    def expand_near_matches(field: str, id_alias: str) -> DataFrame:
        expanded = non_null_df
        if field in near_matches:
            neighbours = non_null_df.join(near_matches[field], ["company", field])
            expanded = expanded.unionByName(
                neighbours.drop(field).withColumnRenamed("neighbour", field)
            )
        return expanded.withColumnRenamed("source_id", id_alias)

    pairs = expand_near_matches(left_field, "left_id").join(
        expand_near_matches(right_field, "right_id"), join_key
    )
    return pairs.filter(col("left_id") < col("right_id")).select("left_id", "right_id")
