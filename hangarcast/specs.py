"""Reference implementations of the jobs in plain SQL.

Each job with an exact result has a ``.sql`` file of the same name next to its code, in DuckDB's
dialect. The SQL favours clarity over scalability, and the tests compare the job's output to it.
Shared CTEs are defined in ``definitions.sql``.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(job: Callable) -> bool:
    """Return whether the job has reference SQL. Approximations and fitted models do not."""
    return "." in job.__module__ and _get_sql_file(job).is_file()


def get_job_sql(job: Callable) -> str:
    """Return a job's full reference query, which reads views named after the input tables."""
    return with_shared_ctes(_get_sql_file(job).read_text())


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    shared_ctes = files(__package__).joinpath("definitions.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{query}\n) AS result"


def _get_sql_file(job: Callable) -> Traversable:
    package, _, _ = job.__module__.rpartition(".")
    return files(package) / f"{job.__name__}.sql"
