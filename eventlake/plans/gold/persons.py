"""The Gold persons table and the lead-to-person map, merged incrementally from Bronze.

Each lead's snapshots are aggregated into one record: its contacts, latest profile and latest
non-null values. Records are mergeable, so Bronze is read only once. Contacts only accumulate, but a
fuzzy link depends on the latest profile and can disappear. Persons affected by an increment are
therefore re-resolved from their records, which lets them merge or split; all others are unchanged.

A stored blocking index provides the match candidates for a changed lead. Each lead is indexed by
its contacts, and by its company combined with each variant of its name with at most one character
deleted. The index is append-only, because a stale entry only adds an extra candidate.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    struct,
    when,
    xxhash64,
)

from eventlake.functions.text import match_text
from eventlake.operators.expectations import validate_unique_key
from eventlake.operators.joins import skew_safe_lookup
from eventlake.operators.near_match import with_deletion_variants
from eventlake.plans.gold.dictionary import canonicalize
from eventlake.plans.identity import links
from eventlake.plans.identity.learning import train_and_score_matches
from eventlake.plans.identity.matching import typo_links
from eventlake.session import run_concurrently, materialize, union_all
from eventlake.sources.bronze import next_increment
from eventlake.sources.lake import Lake
from eventlake.sources.tables import StagedWrite, publish

PERSONS = "gold/leads"
PERSON_FIELDS = ("full_name", "email", "phone", "company", "country")
PROFILE_FIELDS = ("company", "full_name", "email")


class PersonTables:
    """The persons table and the tables published together with it."""

    def __init__(self, lake: Lake) -> None:
        self.people = lake.keyed_table(PERSONS, "person_id")
        self.lead_map = lake.keyed_table("gold/lead_persons", "source_id")
        self.records = lake.keyed_table("state/lead_records", "source_id")
        self.index = lake.keyed_table("state/lead_places", "place")
        self.learned_links = lake.table("gold/learned_links")
        self.exact_map = lake.table("gold/exact_persons")
        # Change log of the person ids that a merge may have inserted, updated or deleted.
        self.journal = lake.table(f"journals/{PERSONS}")


def resolve_gold_persons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Train the match model, union its accepted pairs with the exact links, and publish persons.

    This is a full refresh that replaces the Gold lead table and its map in one step. The accepted
    links are stored with them, so later scheduled merges continue to apply them. Returns each
    lead's person id from exact contact matches alone, plus its person id and that person's lead
    count from both link types.
    """
    lake = Lake(spark, data_dir, out_dir)
    tables = PersonTables(lake)
    increment = next_increment(tables.people, lake.bronze_table("leads_raw"))
    snapshots = increment.so_far("leads_raw")

    def stage_learned_links() -> StagedWrite:
        pairs = train_and_score_matches(lake, snapshots).select(
            "left_id", "right_id", "match_probability"
        )
        return tables.learned_links.draft(
            pairs.filter(col("match_probability") >= threshold)
        )

    def resolve_exact_matches() -> tuple[DataFrame, DataFrame]:
        records = materialize(
            _merge_lead_records(_snapshots_to_records(snapshots)), "lead-records"
        )
        return records, links.resolve_person_ids(_build_contact_edges(records))

    staged_links, (records, exact_matches) = run_concurrently(
        spark, [stage_learned_links, resolve_exact_matches]
    )
    edges = exact_matches.union(staged_links.read().select("left_id", "right_id"))
    resolved = links.with_person_id(
        records, "source_id", links.resolve_person_ids(edges)
    )
    exact_map = links.with_person_id(
        records.select("source_id"), "source_id", exact_matches
    )
    write_tasks = [
        partial(
            tables.people.draft,
            _apply_survivorship(lake, resolved),
            **increment.bookmarks,
        ),
        partial(tables.lead_map.draft, resolved.select("source_id", "person_id")),
        partial(tables.exact_map.draft, exact_map.toDF("source_id", "exact_person_id")),
        partial(tables.records.draft, records),
        partial(tables.index.draft_addition, _build_blocking_keys(records)),
    ]
    publish_persons([*run_concurrently(spark, write_tasks), staged_links])

    combined_map = tables.exact_map.read().join(tables.lead_map.read(), "source_id")
    return skew_safe_lookup(
        combined_map, tables.people.read().select("person_id", "n_leads"), "person_id"
    )


def publish_persons(staged_writes: list[StagedWrite]) -> None:
    if staged_writes:
        validate_unique_key(staged_writes[0].read(), ["person_id"])
    publish(staged_writes)


def draft_persons(lake: Lake, until: str | None = None) -> list[StagedWrite]:
    """Stage changes to the persons table and its related tables. The persons write comes first."""
    tables = PersonTables(lake)
    increment = next_increment(
        tables.people, lake.bronze_table("leads_raw"), until=until
    )
    if increment.is_idle:
        return []

    new_records = _snapshots_to_records(increment.rows["leads_raw"])
    if tables.people.exists:
        changed = materialize(
            _merge_lead_records(
                new_records.unionByName(tables.records.read_keys(new_records))
            ),
            "changed",
        )
        affected = materialize(
            _expand_to_affected_persons(changed, tables), "lead-records"
        )
    else:
        changed = affected = materialize(
            _merge_lead_records(new_records), "lead-records"
        )

    edges = _build_contact_edges(affected).union(
        typo_links(affected.select("source_id", "profile.*"))
    )
    if tables.learned_links.exists:
        learned_edges = tables.learned_links.read().select("left_id", "right_id")
        edges = edges.union(
            learned_edges.join(affected, expr("left_id = source_id"), "left_semi")
        )
    resolved = links.with_person_id(
        affected, "source_id", links.resolve_person_ids(edges)
    )
    # A person id is the id of one of its leads, so these keys cover both old and new persons.
    person_ids = affected.select(col("source_id").alias("person_id"))
    persons = _apply_survivorship(lake, resolved)
    write_tasks = [
        partial(tables.people.draft_upsert, persons, person_ids, **increment.bookmarks),
        partial(
            tables.lead_map.draft_upsert,
            resolved.select("source_id", "person_id"),
            affected,
        ),
        partial(tables.records.draft_upsert, changed, changed),
        partial(tables.index.draft_addition, _build_blocking_keys(changed)),
    ]
    if tables.people.exists:
        write_tasks.append(partial(tables.journal.draft_addition, person_ids))
    return run_concurrently(lake.spark, write_tasks)


def _snapshots_to_records(snapshots: DataFrame) -> DataFrame:
    def to_timestamped_struct(name: str) -> Column:
        return when(col(name).isNotNull(), struct("event_timestamp", "source_id", name))

    profile = struct(
        "event_timestamp", *[match_text(name).alias(name) for name in PROFILE_FIELDS]
    )
    values = [to_timestamped_struct(name).alias(name) for name in PERSON_FIELDS]
    return snapshots.select(
        "source_id",
        links.contacts().alias("contacts"),
        profile.alias("profile"),
        *values,
    )


def _merge_lead_records(records: DataFrame) -> DataFrame:
    contacts = array_distinct(flatten(collect_set("contacts"))).alias("contacts")
    latest_values = [F.max(name).alias(name) for name in ("profile", *PERSON_FIELDS)]
    return records.groupBy("source_id").agg(contacts, *latest_values)


def _build_contact_edges(records: DataFrame) -> DataFrame:
    return links.build_contact_edges(
        records.select(explode("contacts").alias("contact"), "source_id")
    )


def _build_blocking_keys(records: DataFrame) -> DataFrame:
    """Return ``(place, source_id)``, where ``place`` is a blocking key that matching leads share."""
    contacts = records.select(explode("contacts").alias("contact"), "source_id")
    name_variants = with_deletion_variants(
        records.select("source_id", "profile.*").dropna(), "full_name"
    )
    contact_keys = contacts.select(xxhash64("contact").alias("place"), "source_id")
    return contact_keys.union(
        name_variants.select(xxhash64("company", "_form"), "source_id")
    )


def _expand_to_affected_persons(changed: DataFrame, tables: PersonTables) -> DataFrame:
    """Return ``changed`` plus the other records of every person they belonged to or may join."""
    candidates = union_all(
        [tables.index.read_keys(_build_blocking_keys(changed)), changed]
    )
    person_ids = tables.lead_map.read_keys(candidates).select("person_id")
    members = materialize(
        tables.lead_map.read().join(person_ids, "person_id", "left_semi"), "members"
    )
    unchanged = tables.records.read_keys(members).join(
        changed, "source_id", "left_anti"
    )
    return changed.unionByName(unchanged)


def _apply_survivorship(lake: Lake, records: DataFrame) -> DataFrame:
    """Return one row per person with the latest non-null value of each field across its leads."""
    merged = records.groupBy("person_id").agg(
        count("*").alias("n_leads"),
        *[F.max(name)[name].alias(name) for name in PERSON_FIELDS],
    )
    return canonicalize(merged, lake.read("data_dictionary"), "country")
