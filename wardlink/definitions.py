"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each is stored in the `sql` folder next to its job. They are written for clarity, not for scale, and the
tests compare the Spark jobs against them. A `-- uses: a, b` directive exposes other statements as
tables with those names, and `-- reads: a as t` replaces source table `t` with statement `a`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, **sources: str) -> str:
    """Load the named statement as a self-contained query; see `with_dependencies`."""
    return with_dependencies(_read_sql_file(name), **sources)


def with_dependencies(statement: str, **sources: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions.

    Each entry in `sources` is a query that overrides the source table of that name.
    """
    ctes = {name: f"{query}\n" for name, query in sources.items()}
    for name, table in re.findall(
        r"^-- reads: (\w+) as (\w+)$", statement, re.MULTILINE
    ):
        ctes[table] = _read_sql_file(name)

    def add_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in ctes:
                    add_dependencies(_read_sql_file(name))
                    ctes[name] = _read_sql_file(name)

    add_dependencies(statement)
    ctes["result"] = statement
    cte_clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM result"


def _read_sql_file(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
