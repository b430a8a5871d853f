"""Independent reference implementations of the jobs in DuckDB SQL.

Tests compare each job's output with its reference query under the default settings. Queries live in
the ``sql`` directory next to the job's module and may use the shared CTEs in ``tillproof/sql``.
"""

from __future__ import annotations

import re
from importlib import resources

from tillproof.plans.calling import Job

# In dependency order: each CTE may reference the ones before it.
_SHARED_CTES = (
    "read_orders",
    "read_kiosk",
    "read_payments",
    "read_swipes",
    "latest_orders",
    "latest_kiosk",
    "venue_locations",
    "feed_readings",
    "landed_files",
)


def get_job_sql(job: Job) -> str | None:
    """Return the job's reference query with the shared CTEs it needs, or None if it has no query."""
    package = job.__module__.rpartition(".")[0]
    sql_file = (
        resources.files(package).joinpath("sql", f"{job.__name__}.sql")
        if package
        else None
    )
    if sql_file is None or not sql_file.is_file():
        return None
    query, ctes = sql_file.read_text("utf-8"), []
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{name}\b", sql) for sql in [query, *ctes]):
            body = (
                resources.files(__package__)
                .joinpath("sql", f"{name}.sql")
                .read_text("utf-8")
            )
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
