"""Reference SQL that states exactly what some queries return.

Each ``sql/<query>.sql`` file is DuckDB SQL over views named after the
tables (``incident_reports``, ``gazetteer``, ...).  The test suite runs it
beside the Spark query and compares the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def oracle_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
