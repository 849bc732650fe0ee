"""Reference DuckDB queries for validating job results on small datasets."""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("terms.sql")


def has_plain_sql(job: Callable) -> bool:
    """Return whether a SQL file named after `job` exists in the same directory as its module."""
    return _get_statement_path(job).exists()


def load_plain_sql(job: Callable) -> str:
    """Load the reference query for `job`.

    The query assumes default settings and reads from views named after the input tables.
    """
    return with_shared_ctes(_get_statement_path(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as `profiles` and `members`, to a query."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def _get_statement_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
