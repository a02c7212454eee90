from __future__ import annotations

import os
import re
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventlake.operators import timelines
from eventlake.plans.ingest.signing import CURRENT_KEY_SETTING, RETIRED_KEY_SETTING
from eventlake.session import configure, with_settings
from eventlake.sources.tables import Table
from tests.support import DEMO_KEY, RETIRED_DEMO_KEY, SimulatedCrash, InputTables

# The tests run thousands of small plans once each, so the optimizing JIT compiler never pays off.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config(CURRENT_KEY_SETTING, DEMO_KEY)
        .config(RETIRED_KEY_SETTING, RETIRED_DEMO_KEY)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tables(tmp_path) -> InputTables:
    """Create an input directory in which every table exists and is empty."""
    return InputTables(tmp_path / "input")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def sliced(monkeypatch):
    """Lower the hot key thresholds so that small inputs use the sliced plan for skewed data."""
    monkeypatch.setattr(timelines, "ROWS_PER_DRAW", 1)
    monkeypatch.setattr(timelines, "MIN_DRAWS_PER_SLICE", 1)
    monkeypatch.setattr(timelines, "SLICES_PER_PARTITION", 16)


@pytest.fixture
def scanned(monkeypatch) -> list[str]:
    """Record the output table directories scanned during the test."""
    original_scan, scanned_dirs = Table.scan, []

    def scan_spy(table: Table, dirs, schema=None):
        scanned_dirs.extend(dirs)
        return original_scan(table, dirs, schema)

    monkeypatch.setattr(Table, "scan", scan_spy)
    return scanned_dirs


@pytest.fixture
def broadcast_joins(spark, monkeypatch, capsys) -> Iterator[list[str]]:
    """Record the broadcast joins in each written DataFrame, with the broadcast threshold maxed out."""
    df_class = type(spark.range(0))
    original_write, joins = df_class.write.fget, []

    def write_spy(df):
        df.explain()
        joins.extend(re.findall(r"Broadcast\w+Join.*", capsys.readouterr().out))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(2**63 - 1)}):
        yield joins


@pytest.fixture
def crash(monkeypatch):
    """Return a function that injects one failure just before or after a table's next commit."""
    original_commit = Table.commit

    def inject_failure(table: str = "", *, after: bool = False) -> None:
        def failing_commit(self, *args):
            if table not in self.path:
                return original_commit(self, *args)
            monkeypatch.setattr(Table, "commit", original_commit)
            if after:
                original_commit(self, *args)
            raise SimulatedCrash("simulated crash")

        monkeypatch.setattr(Table, "commit", failing_commit)

    return inject_failure
