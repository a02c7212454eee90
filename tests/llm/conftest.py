from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from eventlake.llm import linking


@pytest.fixture(scope="session")
def sample_docs(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture
def band_plans(monkeypatch, capsys) -> list[str]:
    """Record the query plans that join LSH signature bands to their buckets during the test."""
    original_materialize = linking.materialize
    plans = []

    def materialize_spy(df, purpose):
        capsys.readouterr()
        df.explain()
        plan = capsys.readouterr().out
        if purpose == "group-members" and "Generate" in plan:
            plans.append(plan)
        return original_materialize(df, purpose)

    monkeypatch.setattr(linking, "materialize", materialize_spy)
    return plans
