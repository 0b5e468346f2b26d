"""Reference queries in DuckDB SQL, written against a ``documents`` view."""

from importlib.resources import files


def definition(name: str) -> str:
    """Return the reference SQL used to independently verify the entry point ``name``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
