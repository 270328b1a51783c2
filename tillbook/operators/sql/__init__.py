"""Independent DuckDB SQL statements of what some jobs return at their default parameters.

Each file is named after the job it restates and reads the stored tables as views of the
same names. The test suite runs both and compares the results row for row.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
