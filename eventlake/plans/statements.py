"""Reference SQL that defines each job's expected output, for validating the jobs against DuckDB.

Each package keeps its queries in ``sql/``. ``${name}`` inlines another query as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
