"""Brute-force DuckDB SQL reference implementations of the jobs, used to validate their results on small data.

Each statement is a file in the `sql` folder next to its job, and references the input tables and
other statements by name. The files in `functions/sql` are macros with positional arguments $1, $2, ...
None of this SQL runs on Spark.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files(*packages: str) -> dict[str, str]:
    files = (
        file
        for package in packages
        for file in sorted(Path(__file__).parent.glob(f"{package}/sql/*.sql"))
    )
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def load_statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return _read_sql_files("plans", "streaming")


def _expand_macros(sql: str) -> str:
    macros = _read_sql_files("functions")

    def expand_call(call: re.Match) -> str:
        arguments = call[2].split(", ")
        return _expand_macros(
            re.sub(
                r"\$(\d)",
                lambda placeholder: arguments[int(placeholder[1]) - 1],
                macros[call[1]],
            )
        )

    return re.sub(rf"\b({'|'.join(macros)})\(([^()]*)\)", expand_call, sql)


def build_query(statement: str) -> str:
    """Build a self-contained query from a statement, with its dependencies as CTEs in topological order.

    A `-- replace a by b` comment substitutes statement b wherever statement a is referenced.
    """
    overrides = re.findall(r"^-- replace (\w+) by (\w+)$", statement, re.MULTILINE)
    statements = load_statements() | {
        old: load_statements()[new] for old, new in overrides
    }
    ctes = {}

    def add_cte(name: str, sql: str) -> None:
        sql = _expand_macros(sql)
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency, statements[dependency])
        ctes[name] = sql

    add_cte("result", statement)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM result"


def get_job_sql(name: str) -> str:
    """Return the reference query for the named job."""
    return build_query(load_statements()[name])
