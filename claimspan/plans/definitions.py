"""Reference queries in DuckDB SQL, used to validate the output of the Spark jobs.

Each query is a ``.sql`` file next to the job's code. A ``-- with: a, b`` line declares the other
queries that it depends on.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_DEPENDENCY_PATTERN = re.compile(r"^-- with: (.+)$", re.MULTILINE)


def find_sql_files(extra_dirs: Sequence[Path] = ()) -> dict[str, Path]:
    """Map each query name to the path of its SQL file."""
    return {
        path.stem: path
        for root in [_PLANS_DIR, *extra_dirs]
        for path in root.rglob("*.sql")
    }


def build_sql_query(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build the named query over the source tables, with all its dependencies included as CTEs."""
    sql_files = find_sql_files(extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _DEPENDENCY_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
