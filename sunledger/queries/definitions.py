"""Reference implementations of the queries in DuckDB SQL, over views of the input tables.

The statements in ``sql/`` favour simplicity over scalability, for example by enumerating every
slot. This keeps them readable and provides an independent check of the Spark code.
"""

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"


def list_sql_definitions() -> list[str]:
    return sorted(path.name.removesuffix(".sql") for path in SQL_FOLDER.iterdir())


def definition(name: str) -> str:
    """Build a runnable SQL statement for ``name``, with its dependencies prepended as CTEs."""
    defined_names = set(list_sql_definitions())
    cte_bodies: dict[str, str] = {}

    def add_cte(table: str) -> None:
        body = (SQL_FOLDER / f"{table}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", body):
            if dependency in defined_names and dependency not in cte_bodies:
                add_cte(dependency)
        cte_bodies[table] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{body})" for table, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
