"""Identity resolution jobs that group leads into persons and maintain the identity map."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from eventlake.operators.joins import skew_safe_lookup, filter_new_keys
from eventlake.plans.identity import links
from eventlake.plans.identity.matching import score_matches
from eventlake.session import run_concurrently, materialize
from eventlake.sources.bronze import next_increment
from eventlake.sources.keyed import KeyedTable
from eventlake.sources.lake import Lake
from eventlake.sources.tables import publish


def resolve_identity_exact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transitively group leads that ever shared an email or a phone into persons."""
    leads = Lake(spark, data_dir, out_dir).bronze("leads_raw")
    linked = links.resolve_person_ids_by_contact(leads)
    identity_map = links.with_person_id(
        leads.select("source_id").distinct(), "source_id", linked
    )
    linked_counts = linked.groupBy("person_id").agg(count("*").alias("n_others"))
    n_leads = coalesce("n_others", lit(0)) + 1
    with_counts = skew_safe_lookup(identity_map, linked_counts, "person_id")
    return with_counts.select("source_id", "person_id", n_leads.alias("n_leads"))


def match_leads_fuzzy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return same-company lead pairs that fuzzy-match on at least two of name, email and phone."""
    return score_matches(Lake(spark, data_dir, out_dir).bronze("leads_raw"))


def update_identity_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_until: str = "2025-04-01",
) -> DataFrame:
    """Merge newly loaded leads into the identity map and return each lead's change status.

    If the map does not exist, it is first built from the rows loaded before ``first_load_until``.
    """
    lake = Lake(spark, data_dir, out_dir)
    identity_map = lake.keyed_table("gold/identity_map", "source_id")
    if not identity_map.exists:
        merge_identities(lake, identity_map, first_load_until)
    previous_map = identity_map.read().withColumnRenamed(
        "person_id", "previous_person_id"
    )
    merge_identities(lake, identity_map)

    previous = col("previous_person_id")
    current = col("person_id")
    change_type = when(previous.isNull(), "new").when(previous != current, "moved")
    compared = identity_map.read().join(previous_map, "source_id", "left")
    return compared.select(
        "source_id",
        previous,
        current,
        change_type.otherwise("unchanged").alias("map_change"),
    )


def merge_identities(
    lake: Lake, identity_map: KeyedTable, until: str | None = None
) -> None:
    """Upsert the leads loaded since the last merge into the identity map.

    One index maps each contact to a representative lead, and another maps each person to its
    leads. Only the buckets of the increment's contacts, leads and persons are therefore read, and
    older Bronze rows are not rescanned.
    """
    increment = next_increment(
        identity_map, lake.bronze_table("leads_raw"), until=until
    )
    if increment.is_idle:
        return
    contact_index = lake.keyed_table("state/contact_holders", "contact")
    member_index = lake.keyed_table("state/person_members", "person_id")
    leads = increment.rows["leads_raw"].select("source_id").distinct()
    keys = materialize(
        links.extract_contact_keys(increment.rows["leads_raw"]), "contacts"
    )
    new_contacts = keys.groupBy("contact").agg(F.min("source_id").alias("source_id"))

    if identity_map.exists:
        existing_contacts = contact_index.read_keys(keys)
        new_contacts = new_contacts.join(existing_contacts, "contact", "left_anti")
        updates = _recompute_person_ids(
            identity_map, member_index, leads, keys.unionByName(existing_contacts)
        )
    else:
        linked = links.resolve_person_ids(links.build_contact_edges(keys))
        updates = links.with_person_id(leads, "source_id", linked)

    # When a person is merged into another, its old ID is the source_id of an updated lead.
    updates = materialize(updates, "identities")
    affected_person_ids = updates.select(
        explode(array("source_id", "person_id")).alias("person_id")
    )
    writes = [
        partial(
            identity_map.draft_upsert, updates, keys=updates, **increment.bookmarks
        ),
        partial(member_index.draft_upsert, updates, keys=affected_person_ids),
        partial(contact_index.draft_upsert, new_contacts),
    ]
    publish(run_concurrently(lake.spark, writes))


def _recompute_person_ids(
    identity_map: KeyedTable,
    member_index: KeyedTable,
    leads: DataFrame,
    keys: DataFrame,
) -> DataFrame:
    """Return updated map rows for ``leads``, the leads in ``keys``, and their persons' other leads.

    Connected components are computed only over the persons affected by the increment.
    """
    affected_leads = identity_map.read_keys(leads.union(keys.select("source_id")))
    existing_members = materialize(
        member_index.read_keys(affected_leads), "touched-persons"
    )
    keys_with_person_id = links.with_person_id(keys, "source_id", existing_members)
    person_contacts = keys_with_person_id.select(
        "contact", col("person_id").alias("source_id")
    ).distinct()
    merged_persons = links.resolve_person_ids(
        links.build_contact_edges(person_contacts)
    )

    new_leads = filter_new_keys(leads, existing_members, ["source_id"]).withColumn(
        "person_id", col("source_id")
    )
    previous_map = existing_members.unionByName(new_leads).withColumnRenamed(
        "person_id", "previous"
    )
    return links.with_person_id(previous_map, "previous", merged_persons).drop(
        "previous"
    )
