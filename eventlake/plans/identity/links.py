"""Resolve links between lead records into person ids using connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
)

from eventlake.functions.text import match_digits, match_text
from eventlake.operators.components import connected_components
from eventlake.operators.joins import skew_safe_lookup


def contacts() -> Column:
    """Return a snapshot's non-null email and phone as an array of normalized match keys."""
    email = match_text("email")
    phone = match_digits("phone")
    return array_compact(
        array(concat(lit("email:"), email), concat(lit("phone:"), phone))
    )


def extract_contact_keys(leads: DataFrame) -> DataFrame:
    """Return ``(contact, source_id)`` for every email and phone that a lead has ever had."""
    return leads.select(explode(contacts()).alias("contact"), "source_id").distinct()


def build_contact_edges(keys: DataFrame) -> DataFrame:
    """Build an edge from each lead that shares a contact to the smallest lead id sharing it."""
    contact_stats = keys.groupBy("contact").agg(
        F.min("source_id").alias("first"), count("*").alias("n_holders")
    )
    shared_contacts = contact_stats.filter(col("n_holders") > 1)
    return skew_safe_lookup(keys, shared_contacts, "contact", "inner").select(
        "source_id", "first"
    )


def resolve_person_ids(edges: DataFrame) -> DataFrame:
    """Return ``(source_id, person_id)`` for leads whose person id is another, smaller lead id."""
    return connected_components(edges).toDF("source_id", "person_id")


def resolve_person_ids_by_contact(leads: DataFrame) -> DataFrame:
    """Apply ``resolve_person_ids`` to the edges formed by shared emails and phones."""
    return resolve_person_ids(build_contact_edges(extract_contact_keys(leads)))


def with_person_id(df: DataFrame, lead_id_col: str, person_map: DataFrame) -> DataFrame:
    """Add ``person_id``, defaulting to the lead's own id if it is not in ``person_map``."""
    lookup = person_map.select(
        col("source_id").alias("_lead"), col("person_id").alias("_person")
    )
    joined = df.join(lookup, col(lead_id_col) == col("_lead"), "left")
    return joined.select(
        *df.columns, coalesce("_person", lead_id_col).alias("person_id")
    )
