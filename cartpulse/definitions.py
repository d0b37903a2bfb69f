"""Reference SQL definitions of the exact results, in the DuckDB dialect.

Each definition lives in the `sql` folder next to its implementation, favours clarity over
performance, and serves as the test oracle. A first-line header `-- uses: a, b as c` declares its
dependencies on other definitions; `b as c` substitutes `b` for `c` throughout the query.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


def _read_definition(name: str) -> tuple[list[str], str]:
    """Return a definition's dependencies and SQL body."""
    paths = list(_PACKAGE_DIR.glob(f"**/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(
            f"expected one SQL definition named {name}, found {len(paths)}"
        )
    sql = paths[0].read_text(encoding="utf-8")
    header = _USES_PATTERN.match(sql)
    return (header[1].split(", "), sql[header.end() :]) if header else ([], sql)


def build_definition_query(name: str) -> str:
    """Build a definition's standalone query over the stored tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.partition(" as ")
        if (alias or source) not in ctes:
            dependencies, sql = _read_definition(source)
            for dependency in dependencies:
                add_cte(dependency)
            ctes[alias or source] = sql

    add_cte(name)
    clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
