"""Exact round-trip tests for the token store, using the tokenizer as the reference."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlake.llm import rans
from eventlake.llm.queries import END_ID, TOKENIZER_FILE, stored_tokens
from eventlake.llm.token_store import TokenStore, write_tokens
from eventlake.llm.tokenizing import PLAIN_LETTERS, Encoder, Vocabulary, WordwiseEncoder
from tests.llm.support import documents, random_text, with_conflicting_columns

# Combining marks, non-ASCII whitespace, letters with two lowercase forms, and a special token.
EDGE_CASE_STRINGS = [*"aZ'sΣİ1. \t\n\x0b\x1c\x00́\xa0 日😀", "'ll", "<|endoftext|>"]


def load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name), END_ID)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="module")
def by_words(vocabulary) -> Encoder:
    assert vocabulary.encoder_class() is WordwiseEncoder
    return WordwiseEncoder(vocabulary)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.sampled_from(
            [1, 31, 32, 33, 700, rans.SYMBOLS_PER_SPAN, 2 * rans.SYMBOLS_PER_SPAN + 1]
        ),
        min_size=1,
    ),
    st.sampled_from([1, 2, 200_000]),
)
def test_rans_round_trips_block_batches_and_single_spans(lengths, alphabet_size):
    rng = np.random.default_rng(len(lengths))
    blocks = [rng.zipf(1.2, length) % alphabet_size for length in lengths]
    table = rans.FrequencyTable.of(np.concatenate(blocks))
    assert table.widths.sum() == 1 << rans.PRECISION_BITS
    encoded = rans.encode(blocks, table)
    table = rans.FrequencyTable.from_bytes(table.to_bytes())
    assert all(map(np.array_equal, rans.decode(encoded, table), blocks))

    last_span = len(encoded[0].checkpoints) - 1
    (decoded_span,) = rans.decode([encoded[0].spans(last_span, last_span + 1)], table)
    assert np.array_equal(decoded_span, blocks[0][last_span * rans.SYMBOLS_PER_SPAN :])


def test_reference_decoder_reads_rans_stream():
    symbols = np.random.default_rng(0).zipf(1.5, 3000) % 50
    table = rans.FrequencyTable.of(symbols)
    (block,) = rans.encode([symbols], table)
    states = block.checkpoints["states"][0].tolist()
    words = iter(block.words.tolist())
    starts = table.starts.tolist()
    widths = table.widths.tolist()
    decoded = []
    for i in range(len(symbols)):
        quotient, slot = divmod(states[i % rans.LANES], 1 << rans.PRECISION_BITS)
        decoded.append(
            next(
                s for s, start in enumerate(starts) if start <= slot < start + widths[s]
            )
        )
        state = widths[decoded[-1]] * quotient + slot - starts[decoded[-1]]
        states[i % rans.LANES] = (
            state << 32 | next(words) if state < rans.MIN_STATE else state
        )
    assert decoded == symbols.tolist()


def test_encoded_size_is_within_three_percent_of_entropy():
    symbols = np.random.default_rng(0).zipf(1.1, 1_000_000) % 40_000
    encoded = rans.encode(np.array_split(symbols, 16), rans.FrequencyTable.of(symbols))
    counts = np.unique(symbols, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(symbols))).sum() / 8
    assert (
        sum(b.words.nbytes + b.checkpoints.nbytes for b in encoded)
        < 1.03 * entropy_bytes
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_whole_text_encoding(by_words, ids_of, texts):
    ids, offsets = by_words.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_wordwise_encoding_matches_tokenizer_for_all_plain_letter_pairs(
    by_words, ids_of
):
    text = " ".join(
        f"{letter}{letter.join(PLAIN_LETTERS)}{letter}?!" for letter in PLAIN_LETTERS
    )
    assert by_words.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_sample_tokens_round_trip(spark, sample, sample_docs, ids_of):
    sorted_docs = sorted(sample_docs, key=lambda doc: doc["doc_id"])
    encoded = [ids_of(doc["text"]) for doc in sorted_docs]
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, start, ids in zip(
            sorted_docs, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert sorted(map(tuple, stored_tokens(spark, sample).collect())) == expected


@pytest.fixture
def many_parts(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_edge_case_rows_round_trip_across_parts_segments_and_blocks(
    spark, out, many_parts, vocabulary, ids_of
):
    rows = [
        (-5, None),
        (0, ""),
        (1, " \n"),
        (2, random_text(30_000, 1)),
        *[(3, "said twice")] * 2,
    ]
    rows += [(10 + n, random_text(n, n)) for n in range(150)] + [
        (2**62, "last"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'own' AS part"
    )
    store = write_tokens(docs, vocabulary, out, block_tokens=300, segment_bytes=4000)

    encoded = [ids_of(text) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert [
        tuple(row) for row in store.documents().orderBy("start").collect()
    ] == expected
    count_exprs = ["count(DISTINCT part)", "count(DISTINCT frequencies)", "count(*)"]
    n_parts, n_tables, n_blocks = store.blocks().selectExpr(count_exprs).first()
    assert 1 < n_parts < n_tables < n_blocks

    all_tokens = [token for ids in encoded for token in ids]
    for start, end in [
        (0, 2),
        (9, 9),
        (40_000, 40_010),
        (20_000, len(all_tokens) - 7),
        (5, 10**9),
    ]:
        slices = store.between(start, end).orderBy("start").collect()
        assert [token for row in slices for token in row.ids] == all_tokens[start:end]


def test_whitespace_sensitive_tokenizer_encodes_whole_texts(spark, out):
    vocabulary = load_vocabulary("byte_bpe_50k.json")
    text = "Two  spaces,\n\tand a tab 日本"
    assert vocabulary.encoder_class() is Encoder
    (row,) = (
        write_tokens(documents(spark, [text]), vocabulary, out).documents().collect()
    )
    assert Tokenizer.from_str(vocabulary.definition).decode(row.ids[:-1]) == text


def test_empty_input_writes_empty_store_and_overwrite_is_rejected(
    spark, out, vocabulary
):
    assert write_tokens(documents(spark, []), vocabulary, out).documents().count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, ["text"]), vocabulary, out)


def test_detects_corruption_in_any_block_field(spark, out, tmp_path, vocabulary):
    write_tokens(documents(spark, [random_text(500, 1)]), vocabulary, out)
    blocks = pq.read_table(f"{out}/blocks")
    (row,) = blocks.to_pylist()

    def flip_bit(column: str) -> dict:
        return {
            column: row[column][:40] + bytes([row[column][40] ^ 1]) + row[column][41:]
        }

    # Write a deliberately corrupted copy of the store for each field.
    for corruption in [
        *map(flip_bit, ["words", "checkpoints", "frequencies"]),
        {"doc_ids": [9]},
    ]:
        copy_dir = Path(tmp_path, *corruption)
        pq.write_to_dataset(
            pa.Table.from_pylist([row | corruption], blocks.schema), copy_dir / "blocks"
        )
        pq.write_to_dataset(pq.read_table(f"{out}/parts"), copy_dir / "parts")
        with pytest.raises(Exception, match="CorruptBlock"):
            TokenStore(spark, str(copy_dir)).documents().collect()
