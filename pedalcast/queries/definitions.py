"""Independent reference implementations of the queries in DuckDB SQL. The tests compare each query against them."""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load `sql/<name>.sql`, recursively replacing each `${other}` placeholder with the contents of that file."""
    template = (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql(match[1]), template)
