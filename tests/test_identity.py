"""Test identity resolution of leads into persons. Names, emails and phone numbers are synthetic."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.plans.gold import persons as gold_persons
from eventlake.plans.gold.leads import build_gold_leads
from eventlake.plans.gold.persons import resolve_gold_persons
from eventlake.plans.identity import learning, match_model, resolution
from eventlake.plans.identity.match_model import FIELDS, LEVELS
from eventlake.sources.lake import Lake
from tests.support import (
    assert_matches_sql,
    expect_crash,
    day,
    query_expected_rows,
    lead,
    collect_sorted,
)


def test_links_are_transitive_and_ignore_empty_keys(spark, tables):
    tables.add(
        "leads_raw",
        lead(1, day(0), email=" A@x.example"),
        lead(2, day(0), email="a@X.example "),
        lead(2, day(1), phone="+1 (555) 0100"),
        lead(3, day(0), phone="15550100"),
        lead(4, day(0), email="15550100", phone="n/a"),
        lead(5, day(0), email=" ", phone="n/a"),
        lead(6, day(0), email=""),
    )
    result_df = resolution.resolve_identity_exact(spark, tables.path)
    assert collect_sorted(result_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_fuzzy_matching_equals_all_pairs_comparison_with_many_near_duplicates(
    spark, tables
):
    rng = random.Random(5)

    def random_text():
        return rng.choice(
            [None, " ", *["".join(rng.choices("aBé", k=rng.randrange(2, 6)))] * 8]
        )

    leads = [
        lead(
            n % 150,
            day(n),
            full_name=random_text(),
            email=random_text(),
            company=rng.choice(["X", "x ", "y", None]),
        )
        | {"phone": rng.choice([None, "1", "2-", str(n)])}
        for n in range(180)
    ]
    tables.add("leads_raw", *leads)
    assert_matches_sql(
        resolution.match_leads_fuzzy(spark, tables.path), "fuzzy_matches", tables.path
    )
    assert_matches_sql(
        build_gold_leads(spark, tables.path), "merged_persons", tables.path
    )


def test_updated_identity_map_matches_full_rebuild(spark, larger_sample):
    assert_matches_sql(
        resolution.update_identity_map(spark, larger_sample),
        "identity_changes",
        larger_sample,
    )


def test_new_lead_merges_existing_persons_after_crash(spark, tables, out, crash):
    existing_leads = [
        lead(2, day(0), email="a"),
        lead(3, day(0), phone="1"),
        lead(4, day(0), phone="1"),
        lead(5, day(0)),
    ]
    tables.add("leads_raw", *existing_leads)
    resolution.update_identity_map(spark, tables.path, out)
    tables.add(
        "leads_raw",
        lead(9, day(100), email="a", phone="7"),
        lead(4, day(100), phone="7"),
    )
    crash("identity_map")
    with expect_crash():
        resolution.update_identity_map(spark, tables.path, out)

    assert collect_sorted(resolution.update_identity_map(spark, tables.path, out)) == [
        (2, 2, 2, "unchanged"),
        (3, 3, 2, "moved"),
        (4, 3, 2, "moved"),
        (5, 5, 5, "unchanged"),
        (9, None, 2, "new"),
    ]
    rerun_df = resolution.update_identity_map(spark, tables.path, out)
    assert set(collect_sorted(rerun_df, "map_change")) == {("unchanged",)}


def test_learned_matching_finds_injected_duplicates_despite_shared_phone_number(
    spark, tables, out
):
    rng = random.Random(11)

    def random_word():
        return "".join(rng.choices("abcdefghijklmnop", k=8))

    names = [random_word() for _ in range(700)]
    persons = [
        {
            "full_name": rng.choice(names),
            "email": f"{random_word()}@x.example",
            "phone": "555 0100" if n % 3 == 0 else str(10**6 + n),
            "company": "big" if n % 3 == 0 else f"company {n % 90}",
        }
        for n in range(1500)
    ]
    duplicates = {}
    for n in rng.sample(range(1500), 200):
        perturbations = [
            {},
            {"phone": None},
            {"email": random_word()},
            {"full_name": persons[n]["full_name"] + "z"},
            {"company": None},
        ]
        duplicates[n] = persons[n] | rng.choice(perturbations)
    tables.add(
        "leads_raw", *[lead(n, day(0), **person) for n, person in enumerate(persons)]
    )
    tables.add(
        "leads_raw",
        *[lead(10_000 + n, day(0), **person) for n, person in duplicates.items()],
    )

    result_df = learning.learn_lead_matching(spark, tables.path, out)
    predicted_pairs = set(
        collect_sorted(
            result_df.filter("match_probability >= 0.5"), "left_id", "right_id"
        )
    )
    true_pairs = {(n, 10_000 + n) for n in duplicates}
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.6 * len(predicted_pairs)
    assert result_df.count() < 5 * len(persons)
    model_rows = collect_sorted(
        Lake(spark, tables.path, out).output(learning.MODEL_PATH)
    )
    weights = {(field, level): weight for field, level, weight, _ in model_rows}
    for field in ("full_name", "email", "phone"):
        assert weights[field, "equal"] > weights[field, "different"]
    assert weights["phone", "equal"] > weights["phone", "common"]


def test_oversized_block_yields_one_pair_per_member_and_common_email_is_weak_evidence(
    spark, tables
):
    shared_email_leads = [
        lead(n, day(0), full_name=f"{n}{n}", email="all@y.example")
        for n in range(1000, 4000)
    ]
    duplicates = [
        lead(n, day(0), full_name="ann", email="ann@x.example") for n in (1, 2, 3)
    ]
    misspelt = [
        lead(n, day(0), full_name="anne", email="anne@x.example") for n in (4, 5)
    ]
    tables.add(
        "leads_raw",
        *shared_email_leads,
        *duplicates,
        *misspelt,
        lead(6, day(0), email="ann@x.example"),
    )
    result_df = learning.learn_lead_matching(spark, tables.path)
    rows_by_pair = {(row.left_id, row.right_id): row for row in result_df.collect()}
    shared_email_pairs = {(1000, n) for n in range(1001, 4000)}
    assert set(rows_by_pair) == {
        (1, 2),
        (1, 3),
        (1, 4),
        (4, 5),
        (1, 6),
        *shared_email_pairs,
    }
    levels = {
        pair: (row.full_name_level, row.email_level)
        for pair, row in rows_by_pair.items()
    }
    assert [levels[pair] for pair in [(1, 2), (1, 4), (1, 6), (1000, 1001)]] == [
        ("equal", "equal"),
        ("typo", "typo"),
        ("missing", "equal"),
        ("different", "common"),
    ]
    accepted_pairs = {
        pair for pair, row in rows_by_pair.items() if row.match_probability >= 0.5
    }
    assert accepted_pairs == {(1, 2), (1, 3), (1, 4), (4, 5)}


@given(
    st.dictionaries(st.tuples(*[st.sampled_from(LEVELS)] * 4), st.integers(1, 10**10))
)
@settings(deadline=None, max_examples=100)
def test_fit_converges_for_arbitrary_pattern_counts(pattern_counts):
    model = match_model.fit(pattern_counts)
    for pattern in pattern_counts:
        log_odds = model.intercept + sum(
            model.weights[term] for term in zip(FIELDS, pattern)
        )
        assert (log_odds > 0) == match_model.has_strong_agreement(pattern)


def test_resolution_merges_misspelt_duplicates_in_sample(spark, larger_sample):
    result_rows = resolve_gold_persons(spark, larger_sample).collect()
    exact_match_rows = query_expected_rows("persons_by_contact", larger_sample)
    exact_id_by_lead = {row["source_id"]: row["person_id"] for row in exact_match_rows}
    assert {
        row.source_id: row.exact_person_id for row in result_rows
    } == exact_id_by_lead
    cluster_sizes = Counter(row.person_id for row in result_rows)
    assert all(row.n_leads == cluster_sizes[row.person_id] for row in result_rows)

    person_by_exact_id = {row.exact_person_id: row.person_id for row in result_rows}
    duplicates = query_expected_rows("misspelt_duplicates", larger_sample)
    true_pairs = {
        pair
        for row in duplicates
        if len(pair := frozenset(map(exact_id_by_lead.get, row.values()))) > 1
    }
    assert len(true_pairs) >= 10
    components = {exact_id: {exact_id} for exact_id in person_by_exact_id}
    for left_id, right_id in true_pairs:
        components |= dict.fromkeys(
            merged := components[left_id] | components[right_id], merged
        )
    assert person_by_exact_id == {
        exact_id: min(component) for exact_id, component in components.items()
    }


def test_learned_links_persist_across_failed_run_and_later_merges(
    spark, tables, out, crash
):
    def read_lead_persons():
        return collect_sorted(Lake(spark, tables.path, out).output("gold/lead_persons"))

    tables.add(
        "leads_raw",
        lead(2, day(0), full_name="Zoë Lind", company="old"),
        lead(2, day(1), email="zoe@x.example"),
        lead(3, day(0), full_name="zoe lind", email="zoey@x.example", company="new"),
        lead(
            4, day(0), full_name="zoe lind", email="namesake@x.example", company="new"
        ),
    )
    resolved_df = resolve_gold_persons(spark, tables.path, out)
    assert collect_sorted(resolved_df) == [(2, 2, 2, 2), (3, 3, 2, 2), (4, 4, 4, 1)]
    tables.add("leads_raw", lead(1, day(9), email="zoey@x.example"))
    crash("gold/leads")
    with expect_crash():
        resolve_gold_persons(spark, tables.path, out)
    assert read_lead_persons() == [(2, 2), (3, 2), (4, 4)]
    build_gold_leads(spark, tables.path, out)
    assert read_lead_persons() == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_empty_input_resolves_to_no_persons(spark, tables):
    assert resolve_gold_persons(spark, tables.path).count() == 0


def test_changed_lead_in_large_company_is_compared_only_with_its_candidates(
    spark, tables, out, monkeypatch
):
    def make_company_lead(lead_id: int, timestamp, name: str) -> dict:
        return lead(
            lead_id,
            timestamp,
            company="large",
            full_name=name,
            email=f"{name}@x.example",
        )

    names = [f"{n:05}{n:05}" for n in range(100_000)]
    tables.add(
        "leads_raw",
        *[make_company_lead(n, day(0), name) for n, name in enumerate(names)],
    )
    build_gold_leads(spark, tables.path, out)
    original_typo_links = gold_persons.typo_links
    compared_ids = []

    def spy_typo_links(profiles_df):
        compared_ids.extend(collect_sorted(profiles_df, "source_id"))
        return original_typo_links(profiles_df)

    monkeypatch.setattr(gold_persons, "typo_links", spy_typo_links)
    tables.add("leads_raw", make_company_lead(70_000, day(9), names[5] + "x"))
    persons_df = build_gold_leads(spark, tables.path, out)
    assert compared_ids == [(5,), (70_000,)]
    assert collect_sorted(persons_df.filter("n_leads > 1"), "person_id", "n_leads") == [
        (5, 2)
    ]
    assert persons_df.count() == 99_999
