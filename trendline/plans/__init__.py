"""Report and job plans. Each query has a DataFrame-level function and a
``*_job(spark, root, ...)`` form that reads the stored tables under ``root``.

Queries whose result can be stated in plain SQL keep that SQL in a ``.sql``
file named after the query, beside the module; ``result_sql`` loads it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of what query ``name`` returns, over tables named as stored."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available_sql() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
