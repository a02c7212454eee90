"""Compare column functions with their Python equivalents."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, transform

from eventlake.functions.csv_text import split_fields, split_records
from eventlake.functions.money import sum_money
from eventlake.functions.signatures import hmac_sha256
from eventlake.functions.text import folder_name, parse_integer
from eventlake.functions.times import floor_div
from tests.support import sign_payload


def evaluate_expression(spark, column_fn, values, sql_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, x {sql_type}")
    return [row[0] for row in df.orderBy("n").select(column_fn(col("x"))).collect()]


def parse_csv(content):
    return transform(split_records(content), split_fields)


# Dummy keys: shorter than the block size, exactly one block, and longer (must be hashed first).
@pytest.mark.parametrize("key", ["clé", "k" * 64, "k" * 65])
def test_hmac_matches_standard_library(spark, key):
    payloads = ["", "a", "line\r\nbreak", "日本語😀", "x" * 1000]
    assert evaluate_expression(spark, lambda x: hmac_sha256(x, key), payloads) == [
        sign_payload(p, key) for p in payloads
    ]


def test_csv_round_trip(spark):
    rng = random.Random(3)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\\", ""]
    expected, contents = [], []
    for _ in range(200):
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(records)
        expected.append(records)
        contents.append(
            rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])
        )
    assert evaluate_expression(spark, parse_csv, contents) == expected


def test_malformed_quotes_do_not_affect_other_records(spark):
    # Deliberately corrupted files.
    contents = ['a,12" pipe\nb,c\n', '"a"x,b\nc,d', 'a,b\nc,"cut sh', ""]
    assert evaluate_expression(spark, parse_csv, contents) == [
        [["a", '12" pipe'], ["b", "c"]],
        [None, ["c", "d"]],
        [["a", "b"], None],
        [],
    ]


def test_long_field_does_not_cause_stack_overflow(spark):
    field = 'say "hi"\n' * 100_000
    content = 'a,"' + field.replace('"', '""') + '"\n'
    assert evaluate_expression(spark, parse_csv, [content]) == [[["a", field]]]


def test_parse_integer_accepts_only_ascii_integers_in_bigint_range(spark):
    values = [
        "7",
        "-7",
        "007",
        " 7",
        "7.0",
        "1e3",
        "",
        "٧",
        str(2**63 - 1),
        str(2**63),
        None,
    ]
    assert evaluate_expression(spark, parse_integer, values) == [
        7,
        -7,
        7,
        *[None] * 5,
        2**63 - 1,
        None,
        None,
    ]


def test_floor_div_rounds_down(spark):
    numbers = [-1001, -1000, -1, 0, 999, 2**60 + 1]
    assert evaluate_expression(
        spark, lambda x: floor_div(x, 1000), numbers, "bigint"
    ) == [n // 1000 for n in numbers]


def test_folder_names_are_safe_and_distinct(spark):
    topics = [
        "marketing.form_fill",
        "marketing.Form_Fill",
        "a/../b",
        "é",
        "x" * 999,
        "a ",
    ]
    names = evaluate_expression(spark, folder_name, topics)
    assert names[0] == topics[0]
    assert len({name.lower() for name in names}) == len(topics)
    assert all(
        name.isascii() and len(name) < 200 and not {"/", " "} & set(name)
        for name in names
    )


def test_sum_money_rounds_half_away_from_zero_after_summing(spark):
    amounts_by_key = {
        1: [1.005],
        2: [-0.125],
        3: [0.07, 0.0025, 0.0025],
        4: [-0.001],
        5: [None],
    }
    rows = [
        (key, amount) for key, amounts in amounts_by_key.items() for amount in amounts
    ]
    grouped = spark.createDataFrame(rows, "key int, amount double").groupBy("key")
    totals = grouped.agg(sum_money("amount")).orderBy("key").collect()
    assert [str(total) for _, total in totals] == [
        "1.01",
        "-0.13",
        "0.08",
        "0.0",
        "None",
    ]
