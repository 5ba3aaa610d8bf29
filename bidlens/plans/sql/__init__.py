"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<query>.sql`` file computes the rows of the job of the same name over
the stored tables registered as views under their table names. The files are
used to test the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
