"""Runnable jobs.  Each job takes ``(spark, data_dir)`` (plus options), reads the
tables it needs from ``data_dir`` and returns its result as a DataFrame.

Where a result can be stated in plain SQL, a ``<job>.sql`` file beside the job
module states it for DuckDB over the same tables (registered as views under
their table names); the test suite compares each job with it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The DuckDB statement of job ``name``'s result."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Jobs that have a DuckDB statement of their result."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
