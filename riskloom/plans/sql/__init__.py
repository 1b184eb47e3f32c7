"""DuckDB reference queries for the jobs that produce exact results.

Each ``<job>.sql`` file is a simple, single-node definition of that job's result and may use the
views in ``shared_views.sql``. The tests validate the Spark jobs against these queries.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_shared_views(query: str) -> str:
    """Combine the shared view definitions and ``query`` into one self-contained statement."""
    return f"{_read_sql(_SHARED_VIEWS)}\nSELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    """Load all reference queries, keyed by job name."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        name: with_shared_views(_read_sql(name))
        for name in names
        if name != _SHARED_VIEWS
    }
