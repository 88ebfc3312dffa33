"""Reference SQL kept beside the jobs, as tests of what each job returns.

Each ``<name>.sql`` file states in plain SQL (DuckDB dialect) the result of
the job of the same name over the tables ``booking_events``, ``booking_feed``
and ``airports``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(module: str, name: str) -> str:
    """The text of ``<name>.sql`` in package ``module``."""
    return resources.files(module).joinpath(f"{name}.sql").read_text()
