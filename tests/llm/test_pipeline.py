from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventlake.session import materialize
from tests.llm.support import (
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)

LETTERS = "abcdefg"


@pytest.fixture
def folder(tmp_path) -> str:
    benchmark = pa.table({"item_id": [1], "text": [random_text(20, 500, LETTERS)]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def run_pipeline_stages(spark, docs, data_dir) -> dict[str, list]:
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir), name)
        assert name == "mixing" or docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, folder):
    multiline_text = "\n".join(random_words(30, 100, LETTERS))
    texts = {i: random_text(150, i, LETTERS) for i in range(10)} | {
        10: random_text(40_000, 10, LETTERS),
        11: multiline_text,
        20: None,
        21: "",
        22: "12 34",
        23: random_text(100, 23, "αβγδε"),
        30: multiline_text,
        40: random_text(150, 0, LETTERS) + " again",
        50: f"{random_text(90, 50, LETTERS)} {random_text(20, 500, LETTERS)}",
    }
    rows = [
        (i, text, None if i in (1, 23) else "xx", [None, "a"][i % 2])
        for i, text in texts.items()
    ]
    rows_by_stage = run_pipeline_stages(
        spark,
        documents(spark, [*rows, rows[2], (None, random_text(150, 60, LETTERS))]),
        folder,
    )

    remaining_ids = {*texts, None}
    for name, dropped_ids in [
        ("language_id", {20, 21, 22, 23}),
        ("line_dedup", {30}),
        ("near_dedup", {40}),
        ("decontamination", {50}),
    ]:
        remaining_ids -= dropped_ids
        assert {row.doc_id for row in rows_by_stage[name]} == remaining_ids
    assert len(rows_by_stage["decontamination"]) == len(remaining_ids)
    assert {row.lang for row in rows_by_stage["language_id"]} == {"xx"}
    assert {row.doc_id for row in rows_by_stage["mixing"]} <= remaining_ids
    assert {row.epoch for row in rows_by_stage["mixing"] if row.source == "a"} == {
        0,
        1,
        2,
    }
    assert all(
        row.n_chars == len(row.text) for rows in rows_by_stage.values() for row in rows
    )


def test_language_filter_drops_gibberish_and_unknown_languages_but_keeps_short_texts(
    spark, sample, sample_docs
):
    # The Finnish passage and the random letters are synthetic test data.
    finnish = (
        "Hyvää huomenta, tänään on kaunis päivä ja aurinko paistaa järven yllä. Lapset leikkivät "
        "pihalla, kun äiti keittää kahvia ja isä lukee sanomalehteä keittiön pöydän ääressä."
    )
    unknown_texts = [
        finnish,
        *[random_text(count, count) for count in (5, 20, 100, 500)],
    ]
    clean_tokens = [
        doc["text"].split() for doc in sample_docs if doc["text"][:40].count(" ") > 5
    ]
    clean_tokens = [
        tokens
        for tokens in clean_tokens
        if all(word.strip(".,").isalpha() for word in tokens[:5])
    ]
    short_texts = [
        " ".join(tokens[:count])
        for tokens in clean_tokens[:30]
        for count in (1, 2, 3, 5)
    ]
    labelled = [(i, doc["text"], doc["lang"]) for i, doc in enumerate(sample_docs)]
    unlabelled = [(-1 - i, text) for i, text in enumerate(unknown_texts + short_texts)]
    docs = documents(spark, labelled + unlabelled)
    result = corpus_pipeline.keep_known_languages(spark, docs, sample).collect()
    assert len(short_texts) == 120
    assert sorted(row.text for row in result if row.doc_id < 0) == sorted(short_texts)
    assert sum(row.doc_id >= 0 for row in result) == len(labelled)


def test_line_dedup_drops_near_duplicate_remnant_but_keeps_short_text_with_boilerplate(
    spark, folder
):
    lines = [random_text(20, n) for n in range(9)]
    boilerplate = f"{random_text(8, 20)}\n{random_text(8, 21)}"
    edited_lines = [*lines[:4], f"{lines[4]} more", *lines[5:]]
    texts = [
        "\n".join(lines),
        "\n".join(edited_lines),
        f"one\n{boilerplate}",
        f"two\n{boilerplate}",
    ]
    result = corpus_pipeline.drop_repeated_lines(spark, documents(spark, texts), folder)
    assert {row.doc_id: row.text for row in result.collect()} == {
        0: texts[0],
        2: texts[2],
        3: "two",
    }


def test_drops_near_duplicates_without_broadcasting_lsh_bands(
    spark, folder, band_plans
):
    texts = [random_text(150, 0), random_text(150, 1), random_text(150, 0) + " again"]
    result = corpus_pipeline.keep_one_per_class(spark, documents(spark, texts), folder)
    assert sorted(row.doc_id for row in result.collect()) == [0, 1]
    assert band_plans and not any("Broadcast" in plan for plan in band_plans)


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark, folder):
    result = corpus_pipeline.keep_known_languages(
        spark, documents(spark, ["a", "1", None]), folder
    )
    assert [row.text for row in result.collect()] == ["a"]


def test_empty_input_produces_empty_mix(spark, folder):
    assert not any(run_pipeline_stages(spark, documents(spark, []), folder).values())


def test_sample_produces_mix_of_distinct_documents(spark, sample, sample_docs):
    first_epoch = corpus_pipeline.run(spark, sample).filter("epoch = 0").collect()
    assert len(sample_docs) / 3 < len(first_epoch) < len(sample_docs)
    assert len({row.text for row in first_epoch}) == len(first_epoch)
