"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark code.

They favor clarity over speed and share no logic with the Spark code. Each lives in the `sql` folder
of its query's package and references snapshot tables by name. The shared relations in
`operators/sql` are available to all of them as CTEs.
"""

import re
from importlib.resources import files

_PACKAGES = ("plans", "reports", "quality", "network", "streaming")


def _load_sql_statements(*packages: str) -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in packages
        for path in files(f"triplake.{package}").joinpath("sql").iterdir()
    }


def load_sql_specs() -> dict[str, str]:
    """Return a self-contained statement for each query expressible in SQL, keyed by query name."""
    ctes = _load_sql_statements("operators")

    def resolve_dependencies(statement: str) -> list[str]:
        cte_names = (
            name
            for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement)
            if name in ctes
        )
        return [
            dep
            for name in cte_names
            for dep in (*resolve_dependencies(ctes[name]), name)
        ]

    def prepend_ctes(statement: str) -> str:
        cte_names = dict.fromkeys(resolve_dependencies(statement))
        definitions = ", ".join(f"{name} AS (\n{ctes[name]})" for name in cte_names)
        return (
            f"WITH {definitions}\nSELECT * FROM (\n{statement})"
            if cte_names
            else statement
        )

    return {
        name: prepend_ctes(sql)
        for name, sql in sorted(_load_sql_statements(*_PACKAGES).items())
    }
