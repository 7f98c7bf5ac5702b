"""Load the reference SQL that defines each query's expected result.

The statements live in the `sql` folders next to the queries. They are written for DuckDB, favour
clarity over speed, and serve as an independent test oracle. A `-- with: a, b` directive lists other
SQL files to include as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

_WITH_DIRECTIVE_PATTERN = re.compile(r"^-- with: (.+)$", re.MULTILINE)


def load_sql(name: str, *extra_folders: Path) -> str:
    """Return the statement in `<name>.sql` with its dependencies included as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    paths = {path.stem: path for folder in folders for path in folder.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for directive in _WITH_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
