"""Reference SQL for the queries, written in the DuckDB dialect against views named after the tables.

The statements favour clarity over scalability and share no code with the Spark queries, so tests can compare
the two implementations. ``sql/<query>.sql`` defines a query and ``sql/shared`` holds definitions used by
several queries. SQL files support these directives and macros:

- ``-- uses: a, b`` makes other statements available as CTEs;
- ``-- include: a`` inlines the contents of another file;
- ``$label(x)``, ``$code(x)``, ``$date(x)`` and ``$number(x)`` parse a raw string value.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

_CLEAN_LABEL_SQL = (
    r"nullif(regexp_replace(CELL, '^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$', '', 'g'), '')"
)
_CELL_PARSERS = {
    "label": _CLEAN_LABEL_SQL,
    # DuckDB's upper() maps characters one-to-one, whereas full Unicode case mapping expands sharp s to "SS".
    "code": f"upper(replace({_CLEAN_LABEL_SQL}, 'ß', 'SS'))",
    "date": rf"""CASE WHEN regexp_full_match({_CLEAN_LABEL_SQL}, '\d\d\d\d-\d\d?-\d\d?') AND {_CLEAN_LABEL_SQL} NOT LIKE '0000%'
        THEN try_strptime({_CLEAN_LABEL_SQL}, '%Y-%m-%d')::DATE END""",
    "number": rf"""CASE WHEN regexp_full_match({_CLEAN_LABEL_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({_CLEAN_LABEL_SQL} AS DOUBLE)) THEN try_cast({_CLEAN_LABEL_SQL} AS DOUBLE) END""",
}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def _load_sql(name: str) -> str:
    query_path = _SQL_DIR / f"{name}.sql"
    shared_path = _SQL_DIR / "shared" / f"{name}.sql"
    sql = (query_path if query_path.is_file() else shared_path).read_text(
        encoding="utf-8"
    )
    sql = re.sub(
        r"\$(\w+)\((\w+)\)",
        lambda match: _CELL_PARSERS[match[1]].replace("CELL", match[2]),
        sql,
    )
    return re.sub(r"-- include: (\w+)", lambda match: _load_sql(match[1]), sql)


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"-- uses: (.+)", _load_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def build_query_sql(name: str) -> str:
    """Build a self-contained SELECT statement for the named query."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql(cte_name)})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
