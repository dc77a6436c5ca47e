"""The named jobs. Each takes (spark, tables_dir) and returns a DataFrame.

Where a job's result can be stated in SQL, the SQL sits beside its code as
<job>.sql, written for DuckDB over the same tables registered as views.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
