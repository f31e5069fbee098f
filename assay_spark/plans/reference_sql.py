"""Reference SQL (DuckDB dialect) stating what each report returns.

One ``.sql`` file per report in ``plans/sql``, named for what it computes,
each a single self-contained query over the tables registered as views
under their own names.  Tests run them next to the Spark jobs and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {f[:-4]: load(f[:-4]) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
