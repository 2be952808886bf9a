"""Reference implementations of the jobs in plain DuckDB SQL over the input tables, one file per job.

The queries favour readability over performance, and the tests compare job output against them.
A query can reference another job's output, or a table defined in `shared`, by file name. Raw payments
are read from `payments_raw` unless the first line overrides the source with `-- delivery: <table>`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_job_sql(job: str) -> str:
    """Build a job's SQL query, including its transitive dependencies as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }
    if source_match := re.match(r"-- delivery: (\w+)", queries[job]):
        queries["delivery"] = f"SELECT * FROM {source_match[1]}\n"
    ctes: dict[str, str] = {}

    def collect_ctes(name: str) -> None:
        if name in queries and name not in ctes:
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[name]):
                collect_ctes(table)
            ctes[name] = queries[name]

    collect_ctes(job)
    cte_sql = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {job}"
