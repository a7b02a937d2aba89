"""End-to-end jobs and named queries over a folder of source tables.

Every public function here takes a ``SparkSession`` and the folder holding
the source tables (``<root>/<table>.parquet``) and returns a DataFrame. Jobs
that write tables take a ``warehouse`` folder; without one they write to a
fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """SQL text stating the result of query ``name`` over the source tables.

    The statements are plain SQL over tables registered under their source
    names and serve as independent checks of the Spark jobs.
    """
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
