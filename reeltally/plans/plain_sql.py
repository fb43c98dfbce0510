"""Reference SQL for jobs: unoptimized DuckDB queries that define the expected results.

Each query is stored next to its job as ``<job name>.sql`` and may use the views in ``shared_views.sql``. Tests run
the query and the job on the same tables and compare the results.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def plain_sql(job: Callable) -> str | None:
    """Return the job's self-contained reference query, or None if it has none because SQL cannot express it."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return (
        prepend_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_views(query: str) -> str:
    """Prepend the shared view definitions to ``query``."""
    views = (resources.files(__package__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views}\nSELECT * FROM (\n{query}\n)"
