"""Reference SQL for some reports, as tests of the Spark plans.

Each ``sql/<report>.sql`` file states what the report of the same name
returns, in DuckDB's dialect, over views named after the topic tables.
Files whose names start with ``_`` are shared common table expressions:
``_lines.sql`` (records, tokens, verdicts and typed events of resolver
lines, bare or inside collector envelopes), ``_keyed_records.sql`` and
``_shipper_records.sql`` (verdicts and decoded fields of the JSON
envelopes).  A report that names one of their expressions gets
that file put in front of it.  The tests run both the SQL and the Spark
plan and compare the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_CTE_NAME = re.compile(r"^(\w+) AS \(", re.MULTILINE)


def _fragments() -> list[tuple[set[str], str]]:
    out = []
    for p in sorted(SQL_DIR.glob("_*.sql")):
        text = p.read_text().strip()
        out.append((set(_CTE_NAME.findall(text)), text))
    return out


def report_sql(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    words = set(re.findall(r"\w+", body))
    shared = [text for names, text in _fragments() if names & words]
    if not shared:
        return body
    return "WITH\n" + ",\n".join(shared) + f"\nSELECT * FROM (\n{body}\n)"


def all_sql() -> dict[str, str]:
    return {
        p.stem: report_sql(p.stem)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.name.startswith("_")
    }
