"""Reference implementations of the queries in plain DuckDB SQL, used to verify results in tests."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the named SQL statement, which reads the dataset's tables as views."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
