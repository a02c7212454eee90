from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm.arrays import mix_hash64
from eventlake.llm.corpus import ROW_KEY, with_row_key
from eventlake.llm.queries import benchmark_contamination
from eventlake.llm.tiling import (
    find_overlaps,
    flag_contaminated,
    find_greedy_tiles,
    seeded_pairs,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    collect_by_doc_id,
    documents,
    random_words,
    random_text,
    with_conflicting_columns,
)


def reference_tiles(item: list, text: list, min_length: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                pairs = enumerate(zip([*item[i:], None], [*text[j:], None]))
                length = next(n for n, (a, b) in pairs if a is None or a != b)
                best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_length:
            return tiles
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append(best)


def benchmark(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


sequences = st.lists(st.integers(1, 3), max_size=45)


@settings(max_examples=200, deadline=None, database=None)
@given(sequences, sequences, st.integers(1, 5), st.integers(0, 30))
def test_tiles_match_brute_force(item, text, min_length, shared_length):
    text = text[:10] + item[:shared_length] + text[10:]
    hashed = [mix_hash64(np.array(words, np.uint64)) for words in (item, text)]
    assert find_greedy_tiles(*hashed, min_length) == reference_tiles(
        item, text, min_length
    )


def test_flags_sample_documents_containing_a_benchmark_item(spark, sample, sample_docs):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text.as_py())
        for text in pq.read_table(f"{sample}/benchmark.parquet")["text"]
    ]
    expected = {
        doc["doc_id"]: any(item in normalize(doc["text"]) for item in items)
        for doc in sample_docs
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(benchmark_contamination(spark, sample), "contaminated")
        == expected
    )


def test_coverage_counts_reordered_passages_but_not_repeated_fragments(spark):
    item = random_words(20, 1)
    parts = [" ".join(item[start : start + 5]) for start in range(0, 20, 5)]
    texts = [
        f"{random_text(50, 2)} {parts[3].upper()}! {parts[1]}, so {parts[0]}\n{random_text(9, 3)} {parts[2]}",
        f"{parts[0]} and {parts[2]}",
        f"{parts[0]} and {' '.join(item[10:14])}",
        f"{parts[0]} again " * 30,
        " ".join(reversed(item)),
    ]
    docs = documents(spark, texts)
    items = benchmark(spark, (7, " ".join(item)))
    assert collect_by_doc_id(flag_contaminated(docs, items), "coverage") == {
        0: 1,
        1: 0.5,
        2: 0,
        3: 0,
        4: 0,
    }
    assert collect_by_doc_id(find_overlaps(docs, items), "tiles")[1] == [
        (0, 0, 5),
        (10, 6, 5),
    ]


def test_detects_short_items_unspaced_scripts_and_unicode_separators(spark):
    chinese = "下列哪一项是正确的答案"
    spaced = random_text(12, 1)
    items = benchmark(
        spark, (1, chinese), (2, spaced), (3, "Name three primes"), (4, "Zugzwang")
    )
    texts = [
        f"请回答：{chinese}？然后继续。",
        "«" + spaced.replace(" ", "\xa0") + "»",
        "Now name three—primes, please",
        "a zugzwang",
        "name three other primes 下列答案",
    ]
    flagged = flag_contaminated(documents(spark, texts), items)
    assert collect_by_doc_id(flagged, "item_id") == {0: 1, 1: 2, 2: 3, 3: 4, 4: None}
    assert set(collect_by_doc_id(flagged, "coverage").values()) == {0, 1}


def test_shared_template_does_not_explode_candidate_pairs(spark):
    template = "which of the following statements about the passage is true"
    items = [(i, f"{template} {random_text(20, i)}") for i in range(50)]
    texts = [f"{random_text(30, 100 + i)} {template}" for i in range(50)] + [
        items[7][1]
    ]
    pairs = seeded_pairs(
        with_row_key(documents(spark, texts)).select(*ROW_KEY, "text"),
        benchmark(spark, *items).withColumnRenamed("item_id", "item"),
        min_coverage=0.5,
        width=4,
    )
    assert [(row.doc_id, row.item) for row in pairs.collect()] == [(50, 7)]


def test_finds_all_overlaps_when_items_share_templates(spark):
    rng = random.Random(0)
    templates = [random_words(count, count) for count in (4, 7, 16)]
    items = [
        templates[i % 3] + random_words(rng.randint(2, 14), 100 + i) for i in range(36)
    ]
    texts = [item[: rng.randint(4, len(item))] for item in items] + [
        item[3:] for item in items
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if set(item) & set(text)
        and 2 * sum(length for *_, length in reference_tiles(item, text, 4))
        >= len(item)
    }
    overlaps = find_overlaps(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, *enumerate(map(" ".join, items))),
    )
    assert {(row.doc_id, row.item_id) for row in overlaps.collect()} == expected


def test_tile_offsets_in_long_document_containing_entire_benchmark(spark):
    words = random_words(300_000, 1)
    items = [
        (start, " ".join(words[start : start + 20]))
        for start in range(0, len(words), 500)
    ]
    overlaps = find_overlaps(
        documents(spark, [" ".join(words)]), benchmark(spark, *items)
    )
    tiles = dict(overlaps.select("item_id", "tiles").collect())
    assert tiles == {start: [(0, start, 20)] for start, _ in items}


def test_handles_nulls_ties_duplicates_long_texts_conflicting_columns_and_empty_input(
    spark,
):
    text_a = random_text(12, 1)
    text_b = random_text(12, 2)
    repetitive = "la " * 40
    rows = [
        (1, None),
        (2, ""),
        (None, text_a),
        *[(3, f"{text_b} {text_a}")] * 2,
        (3, "clean"),
        (4, repetitive * 3000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = benchmark(
        spark,
        (9, text_a),
        (8, text_b),
        (10, text_a),
        (1, None),
        (2, " ?! "),
        (None, repetitive),
    )
    flagged = flag_contaminated(docs, items)
    assert sorted(
        (r.doc_id or 0, r.n_items, r.item_id or 0) for r in flagged.collect()
    ) == [
        (0, 1, 9),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (3, 2, 8),
        (3, 2, 8),
        (4, 1, 0),
    ]
    assert_preserves_conflicting_columns(flagged)
    assert flag_contaminated(docs, benchmark(spark)).filter("contaminated").count() == 0
    assert flag_contaminated(documents(spark, []), items).collect() == []
