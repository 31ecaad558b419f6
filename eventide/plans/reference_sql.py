"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes, over the landed tables as views named
after them, what the job of the same name returns with default parameters.
The test suite runs both and compares the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("eventide.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("eventide.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in names()}
