from __future__ import annotations

from itertools import pairwise, product

import xxhash
from pyspark.sql.functions import col

from eventlake.llm.line_chunks import chunks, remove_repeated_chunks
from eventlake.llm.queries import deduplicated_lines
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_by_doc_id,
    documents,
    random_words,
    with_conflicting_columns,
)


def collect_chunks(docs) -> dict:
    return collect_by_doc_id(docs.withColumn("chunks", chunks(col("text"))), "chunks")


def reference_chunks(lines: list[str]) -> list[tuple[int, int]]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    rotated = [(previous << 1 | previous >> 63) % 2**64 for previous in [0, *hashes]]
    # Flip the sign bit so the unsigned hashes compare like signed 64-bit integers.
    rolling = [previous ^ current ^ 2**63 for previous, current in zip(rotated, hashes)]
    peaks = [
        i
        for i in range(1, len(lines) - 2)
        if rolling[i - 1] < rolling[i] > rolling[i + 1]
    ]
    return list(pairwise([0, *[peak + 1 for peak in peaks], len(lines)]))


def reference_chunk_removal(
    docs: list[dict], with_windows: bool
) -> dict[int, tuple[str, int]]:
    first_occurrences, results = {}, {}
    for doc_id, lines in sorted(
        (doc["doc_id"], doc["text"].split("\n")) for doc in docs
    ):
        non_blank = [i for i, line in enumerate(lines) if line.strip() and with_windows]
        removed = set()
        for start, end in sorted(
            reference_chunks(lines) + [(a, b + 1) for a, b in pairwise(non_blank)]
        ):
            if sum(bool(line.strip()) for line in lines[start:end]) >= 2:
                first_id, first_end = first_occurrences.setdefault(
                    tuple(lines[start:end]), (doc_id, end)
                )
                removed.update(
                    range(max(start, first_end) if first_id == doc_id else start, end)
                )
        kept_lines = [line for i, line in enumerate(lines) if i not in removed]
        results[doc_id] = ("\n".join(kept_lines), len(removed))
    return results


def test_sample_chunk_and_window_deduplication_matches_reference(
    spark, sample, sample_docs
):
    chunks_only = reference_chunk_removal(sample_docs, False)
    with_windows = reference_chunk_removal(sample_docs, True)
    rows = deduplicated_lines(spark, sample).collect()
    assert {
        r.doc_id: (r.text, r.n_chunk_lines + r.n_window_lines) for r in rows
    } == with_windows
    assert all(row.n_chunk_lines == chunks_only[row.doc_id][1] for row in rows)
    assert (
        sum(row.n_chunk_lines for row in rows)
        > sum(row.n_window_lines for row in rows)
        > 0
    )
    assert "" in [row.text for row in rows]

    chunks_only_df = remove_repeated_chunks(
        spark.read.parquet(f"{sample}/documents.parquet"), False
    )
    assert {
        row.doc_id: (row.text, row.n_chunk_lines) for row in chunks_only_df.collect()
    } == chunks_only


def test_short_duplicate_blocks_are_fully_removed_in_any_context(spark):
    texts, expected = [], []
    for size, separator in product(range(2, 7), ["\n", "\n\n"]):
        block = separator.join(random_words(size, 1000 + len(texts)))
        for copy_index in range(12):
            context = random_words(2 + copy_index % 5, len(texts))
            before = context[: copy_index % 4]
            after = context[copy_index % 4 :]
            texts.append("\n".join([*before, block, *after]))
            expected.append("\n".join(context) if copy_index else texts[-1])
    result = remove_repeated_chunks(documents(spark, texts)).collect()
    assert {row.doc_id: row.text for row in result} == dict(enumerate(expected))
    assert all((row.n_removed > 0) == (row.doc_id % 12 > 0) for row in result)
    assert all(row.n_removed < row.n_chunks for row in result)


def test_overlapping_duplicate_preserves_first_occurrence(spark):
    texts = ["a\na\na", "b\nc\nb\nc\nb\nc\nd"]
    cleaned = collect_by_doc_id(remove_repeated_chunks(documents(spark, texts)), "text")
    assert cleaned == {0: "a\na", 1: "b\nc\nd"}


def test_chunks_reconstruct_text_and_have_at_least_two_lines(spark):
    texts = ["\n".join(random_words(count, count)) for count in range(2, 60)] + [
        "\n\na\r\n\n"
    ]
    for doc_id, doc_chunks in collect_chunks(documents(spark, texts)).items():
        assert "\n".join(doc_chunks) == texts[doc_id]
        assert all("\n" in chunk for chunk in doc_chunks)


def test_duplicate_passage_is_removed_at_any_offset(spark):
    passage = random_words(60, 0)
    contexts = [
        (random_words(shift, shift), random_words(7, 99 + shift))
        for shift in range(1, 9)
    ]
    texts = ["\n".join(before + passage + after) for before, after in contexts]
    cleaned = collect_by_doc_id(remove_repeated_chunks(documents(spark, texts)), "text")
    assert cleaned[0] == texts[0]
    for doc_id, (before, after) in list(enumerate(contexts))[1:]:
        lines = cleaned[doc_id].split("\n")
        assert [line for line in lines if line not in passage] == before + after
        assert not set(lines) & set(passage)


def test_single_and_blank_lines_are_preserved(spark):
    texts = [
        "All mine.",
        "All mine.",
        "All mine.\n \n",
        "All mine.\n \n",
        "\n\n\n",
        "\n\n\n",
    ]
    assert collect_by_doc_id(
        remove_repeated_chunks(documents(spark, texts)), "text"
    ) == dict(enumerate(texts))


def test_removes_duplicates_within_a_long_document(spark):
    lines = random_words(30_000, 1)
    (row,) = remove_repeated_chunks(documents(spark, ["\n".join(lines * 3)])).collect()
    assert row.text.split("\n")[:30_000] == lines
    assert row.text.count("\n") < 30_030


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, "a\nb"),
        (2, "a\nb"),
        (2, "a\nb"),
        (3, "a\nb"),
        (3, "c\nd"),
        (4, None),
        (5, ""),
    ]
    result = remove_repeated_chunks(with_conflicting_columns(documents(spark, rows)))
    assert sorted(
        (row.doc_id or 0, row.n_removed, row.text) for row in result.collect()
    ) == [
        (0, 1, ""),
        (2, 0, "a\nb"),
        (2, 0, "a\nb"),
        (3, 0, "c\nd"),
        (3, 1, ""),
        (4, 0, None),
        (5, 0, ""),
    ]
    assert_preserves_conflicting_columns(result)
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
