"""Runnable jobs: each takes a SparkSession and the folder holding the pool's tables.

Every job reads the tables it needs with their declared schemas and
returns a DataFrame; nothing is collected to the driver.

Beside the job modules lie ``<query>.sql`` files: the same result written
as plain SQL over the raw tables (registered as views under their table
names), run with DuckDB in the tests as an independent statement of what
each job must return.  They fix the default parameters of the job.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(name: str) -> str:
    """The plain-SQL statement of job ``name`` at its default parameters."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
