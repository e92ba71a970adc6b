"""Load the reference SQL queries that independently specify each job's expected output.

The SQL files live next to the jobs and run in DuckDB, with the input tables as views. The tests
compare job output against them. A file declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_spec_sql(name: str, *extra_dirs: Path) -> str:
    """Return the query in ``sql/<name>.sql``, with its dependencies prepended as CTEs."""
    sql_files = {
        p.stem: p
        for root in (_PACKAGE_DIR, *extra_dirs)
        for p in root.glob("*/sql/*.sql")
    }
    queries: dict[str, str] = {}

    def add_query(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_query(dependency)
        queries.setdefault(query_name, sql)

    add_query(name)
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in queries.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
