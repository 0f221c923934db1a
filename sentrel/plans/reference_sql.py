"""Reference SQL for the queries whose result plain SQL can state exactly.

Each query's SQL lives in ``sql/<query>.sql`` and reads the tables as views
named after them (``train_pairs``, ``validation_pairs``, ``test_pairs``,
``pair_requests``).  The dialect is DuckDB's; the test suite runs each
statement and compares it with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every ``sql/*.sql`` file."""
    folder = resources.files("sentrel.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
