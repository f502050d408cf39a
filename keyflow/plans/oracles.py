"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file beside the job modules reads the topic tables as views named
after them and states one job's result. Tests compare the jobs with it.
"""

from __future__ import annotations

from importlib import resources


def sql(name: str) -> str:
    """The text of ``keyflow/plans/<name>.sql``."""
    return resources.files("keyflow.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
