"""Loader for the DuckDB reference SQL that computes expected query results independently of Spark.

Each statement is a `.sql` file next to the code it validates. A `-- uses: a, b` directive includes
`a.sql` and `b.sql` as common table expressions (CTEs). `name=file` binds a CTE name to a different
file for the whole statement, so one definition can be applied to different inputs.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Return the SQL for statement `name`, with its dependencies inlined as CTEs."""
    files = statement_files()
    ctes: dict[str, str] = {}

    def resolve_statement(statement_name: str) -> str:
        sql = files[statement_name].read_text(encoding="utf-8")
        for dependency in ", ".join(_USES_DIRECTIVE.findall(sql)).split(", "):
            alias, _, source = dependency.partition("=")
            if alias and alias not in ctes:
                ctes[alias] = resolve_statement(source or alias)
        return sql

    ctes["outcome"] = resolve_statement(name)
    clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM outcome"
