"""Reference SQL queries for the jobs, written in DuckDB's dialect against the input tables by name.

Each query is stored as ``<job name>.sql`` next to the job's module. The tests compare the job's output with it.
"""

import sys
from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str:
    """Return the job's reference query, prefixed with the shared SQL definitions."""
    shared_sql = (
        files(__package__).joinpath("shared_terms.sql").read_text(encoding="utf-8")
    )
    package = sys.modules[job.__module__].__package__
    query = files(package).joinpath(f"{job.__name__}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
