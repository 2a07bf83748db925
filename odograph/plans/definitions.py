"""DuckDB reference queries that the tests use to verify job results.

Each file in ``sql`` reads the input tables by name. A ``-- uses: a, b`` directive includes
``a.sql``, ``b.sql`` and their transitive dependencies as CTEs named after the files.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PREFIX = "-- uses: "


def load_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(", "):
                    add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
