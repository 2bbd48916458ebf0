"""Expected-result SQL for queries whose result can be stated in plain SQL.

Each ``<query>.sql`` file states, in standard SQL over the landed tables
registered as views under their own names, what the query of the same name
returns.  The tests run these statements in an embedded SQL engine and compare
the rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected-result SQL text for one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
