"""Reference SQL implementations of the jobs (DuckDB dialect), not optimized for scale.

The tests compare each job's output with the query of the same name. A SQL file can select from the input
tables or from any other SQL file by name. The ``normalized(name)`` macro expands to name normalization SQL.
"""

import re
from functools import cache
from importlib import resources

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]+"
_NORMALIZE_NAME_SQL = f"coalesce(upper(replace(regexp_replace({{}}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), 'ß', 'ss')), 'NAN')"


@cache
def _load_sql_definitions() -> dict[str, str]:
    sql_files = (
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): _expand_macros(
            entry.read_text(encoding="utf-8")
        )
        for entry in sql_files
    }


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"\bnormalized\(([^()]+)\)",
        lambda match: _NORMALIZE_NAME_SQL.format(match[1]),
        sql,
    )


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_definitions())


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies included as common table expressions (CTEs)."""
    definitions = _load_sql_definitions()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = definitions[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
