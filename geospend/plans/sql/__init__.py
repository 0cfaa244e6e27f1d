"""Reference DuckDB SQL that defines each query's expected result for testing.

Each ``<name>.sql`` file contains one SELECT over the input tables. It may depend on the results
of other files, declared in a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlCatalog:
    """Catalog of the SQL statements in this package and any ``extra_folders``."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._files = {
            file.stem: file for folder in folders for file in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained statement with all dependencies included as CTEs."""
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        cte_sql = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {name}"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._files[name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    self._gather(dependency, ctes)
        ctes[name] = sql
