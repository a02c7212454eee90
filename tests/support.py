"""Test helpers for building small input tables and comparing results with reference SQL."""

from __future__ import annotations

import csv
import hashlib
import hmac
import io
import itertools
import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from eventlake.plans.statements import load_sql
from eventlake.sources.schemas import SCHEMAS

# Dummy keys used to sign the sample data.
DEMO_KEY = "demo-key-2"
RETIRED_DEMO_KEY = "demo-key-1"


class SimulatedCrash(RuntimeError):
    pass


def expect_crash():
    """Expect a simulated crash, matching only the message as streaming queries wrap handler errors."""
    return pytest.raises(Exception, match="simulated crash")


def at(text: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to 2025-03-14 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2025-03-14 {text}")


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


class InputTables:
    """An input directory of synthetic tables, populated one file at a time."""

    def __init__(self, data_dir: Path) -> None:
        self.path = str(data_dir)
        self._numbers = itertools.count(1)
        for table_name in SCHEMAS:
            (data_dir / f"{table_name}.parquet").mkdir(parents=True)

    def add(self, table_name: str, *rows: dict) -> None:
        schema = to_arrow_schema(SCHEMAS[table_name])
        rows_with_defaults = [self._defaults(table_name, row) | row for row in rows]
        self.add_arrow(table_name, pa.Table.from_pylist(rows_with_defaults, schema))

    def add_arrow(self, table_name: str, table: pa.Table) -> None:
        file_number = next(self._numbers)
        file = Path(self.path, f"{table_name}.parquet", f"{file_number:04d}.parquet")
        # Write to a hidden file and rename it so a running stream never sees a partial file.
        temp_file = file.with_name(f".{file.name}")
        pq.write_table(table, temp_file)
        # The file stream source processes files in modification time order.
        os.utime(temp_file, (1_750_000_000 + file_number, 1_750_000_000 + file_number))
        temp_file.rename(file)

    def add_share(
        self, source_dir: str, table_names, shard_index: int, of: int, **overrides
    ) -> None:
        """Add every ``of``-th row of the given tables, so later shards contain many late rows."""
        for table_name in table_names:
            table = pq.read_table(f"{source_dir}/{table_name}.parquet")
            for column, value in overrides.items():
                column_index = table.schema.get_field_index(column)
                values = pa.array(
                    [value] * table.num_rows, table.schema[column_index].type
                )
                table = table.set_column(column_index, column, values)
            self.add_arrow(
                table_name, table.take(list(range(shard_index, table.num_rows, of)))
            )

    def add_all(self, source_dir: str, *table_names: str) -> None:
        self.add_share(source_dir, table_names, 0, 1)

    def _defaults(self, table_name: str, row: dict) -> dict:
        if table_name.endswith("_raw"):
            ingested_at = row["event_timestamp"]
            return {
                "_ingested_at": ingested_at,
                "_source_path": "test",
                "_pipeline_version": "0",
            }
        ids = dict.fromkeys(
            ["message_id", "delivery_id", "file_id", "refresh_id"], next(self._numbers)
        )
        return ids | {
            "received_at": row.get("event_time") or at("2025-05-01"),
            "file_name": "f.csv",
        }


def order(time, user="u", product="p", amount=1.0, status="placed", **more) -> dict:
    return (
        _make_shop_event(time, user, product)
        | {"amount": amount, "status": status}
        | more
    )


def cart(time, user="u", product="p", action="add", quantity=1, **more) -> dict:
    return (
        _make_shop_event(time, user, product)
        | {"action": action, "quantity": quantity}
        | more
    )


def view(time, user="u", product="p", **more) -> dict:
    return _make_shop_event(time, user, product) | {"page_type": "product"} | more


def lead(source_id: int, time: datetime, **more) -> dict:
    return {"source_id": source_id, "event_timestamp": time} | more


def event(source_id: int, time: datetime, activity_type, lead_id=1, **more) -> dict:
    return lead(source_id, time, activity_type=activity_type, lead_id=lead_id, **more)


def sign_payload(payload: str, key: str = DEMO_KEY) -> str:
    return hmac.new(key.encode(), payload.encode(), hashlib.sha256).hexdigest()


def callback(event_id=1, key=DEMO_KEY, **fields) -> dict:
    body = {
        "id": event_id,
        "occurredAt": "2025-05-01T09:30:00Z",
        "eventType": "form_fill",
    } | fields
    return delivery(json.dumps(body), key)


def delivery(body: str | None, key: str = DEMO_KEY) -> dict:
    return {
        "body": body,
        "signature": None if body is None else sign_payload(body, key),
    }


def export(entity: str, *lines: list | str, key: str = DEMO_KEY) -> dict:
    """Build a signed CSV export. Each line is a list of fields or a string written verbatim."""
    buffer = io.StringIO()
    for line in lines:
        if isinstance(line, str):
            buffer.write(line)
        else:
            csv.writer(buffer).writerow(line)
    text = buffer.getvalue()
    return {"entity": entity, "content": text, "signature": sign_payload(text, key)}


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def count_rows_per_file(path: str) -> dict[Path, int]:
    """Return the row count of each data file under ``path``."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(path).rglob("part-*.parquet")
    }


def count_rows_written(path: str, existing_files: dict[Path, int]) -> int:
    return sum(
        count
        for file, count in count_rows_per_file(path).items()
        if file not in existing_files
    )


def read_published_rows(path: str, *columns: str, version: int = -1) -> list[tuple]:
    """Return a published version's sorted rows, as seen by a reader without this library."""
    manifests = sorted(Path(path, "_versions").glob("*.txt"))
    parts = manifests[version].read_text().split() if manifests else []
    tables = [pq.read_table(Path(path, part), partitioning=None) for part in parts]
    return sorted(
        (
            tuple(row[name] for name in columns)
            for table in tables
            for row in table.to_pylist()
        ),
        key=str,
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name, schema in SCHEMAS.items():
        path = Path(data_dir, f"{table_name}.parquet")
        is_empty = path.is_dir() and not any(path.iterdir())
        connection.register(
            table_name,
            to_arrow_schema(schema).empty_table() if is_empty else pq.read_table(path),
        )
    return connection


def query_expected_rows(query_name: str, data_dir: str) -> list[dict]:
    return (
        connect_duckdb(data_dir).sql(load_sql(query_name)).to_arrow_table().to_pylist()
    )


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has exactly the columns and rows returned by the named SQL query."""
    assert_same_rows(
        df.toArrow(),
        connect_duckdb(data_dir).sql(load_sql(query_name)).to_arrow_table(),
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert _normalize_rows(actual) == _normalize_rows(expected)


def _normalize_rows(table: pa.Table) -> list[str]:
    def normalize(value):
        if isinstance(value, float):
            return f"{value + 0.0:.11g}"
        if isinstance(value, dict):
            return [normalize(item) for item in value.values()]
        if isinstance(value, list):
            return [normalize(item) for item in value]
        return value.isoformat() if isinstance(value, datetime) else value

    return sorted(repr(normalize(row)) for row in table.to_pylist())


def _make_shop_event(time: str | None, user, product) -> dict:
    return {"event_time": time and at(time), "user_id": user, "product_id": product}
