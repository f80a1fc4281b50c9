"""Reference SQL of the datasets, one standalone statement per file.

Each file states what one dataset returns in plain SQL over the source tables
(registered as views under their table names). The tests run it in DuckDB and
compare the rows with the Spark plan, which is written independently of it. Where a
dataset builds on another one, ``{name}`` stands for that one's statement.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of dataset ``name``."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda m: f"({reference_sql(m[1]).strip().rstrip(';')})", text)


def available() -> list[str]:
    """Names of the datasets that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
