"""DuckDB SQL reference implementations that provide each query's expected results in tests.

The statements favour clarity over performance: they use pairwise joins, full group sorts and
recursion. They read the dataset's tables as views of the same names. `$name` expands to the file
`name.sql`, and `$name(x)` to that file with `x` substituted for `{value}`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PLACEHOLDER_PATTERN = re.compile(r"\$([a-z_]+)(?:\(([^()]*)\))?")


def render_sql(name: str) -> str:
    """Load the named SQL template and recursively expand its placeholders."""

    def expand_placeholder(match: re.Match) -> str:
        return f"(\n{render_sql(match[1]).replace('{value}', match[2] or '{value}')})"

    sql_dir = files(__name__)
    sql_file = sql_dir / f"{name}.sql"
    template = (
        sql_file if sql_file.is_file() else sql_dir / "parts" / sql_file.name
    ).read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
