"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each file is named after the job it checks and reads the tables ``submits``, ``tasks`` and
``payments`` as views.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
