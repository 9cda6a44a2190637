"""Reference SQL for the jobs, in DuckDB's dialect, used to test them.

Each ``sql/<name>.sql`` file states what one job computes as a single
SELECT over the raw tables (by their source names) and over other
relations of this module. ``reference_sql`` prefixes the relations a query
reads as common table expressions, so the result runs against the six raw
tables alone. ``{as_of}`` and ``{as_of_date}`` stand for the run time.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Relations used only as building blocks of other queries, not as jobs of their own.
BUILDING_BLOCKS = ("extract_selected_lines", "extract_parsed_lines")


def relations() -> list[str]:
    """Every relation with a reference query; any query may read another by name."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def available() -> list[str]:
    """The jobs that have reference SQL."""
    return [name for name in relations() if name not in BUILDING_BLOCKS]


def fragment(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def depends(name: str) -> list[str]:
    """The relations ``name`` reads, found by name in its text."""
    text = "\n".join(line for line in fragment(name).splitlines() if not line.lstrip().startswith("--"))
    return [r for r in relations() if r != name and re.search(rf"\b{r}\b", text)]


def _order(name: str, seen: dict[str, None]) -> None:
    for dep in depends(name):
        if dep not in seen:
            _order(dep, seen)
            seen[dep] = None


def reference_sql(name: str, as_of: str) -> str:
    """The full query for ``name`` over the raw tables, with the run time ``as_of`` (``YYYY-MM-DD HH:MM:SS``)."""
    deps: dict[str, None] = {}
    _order(name, deps)
    parts = [f"{dep} AS (\n{fragment(dep)}\n)" for dep in deps]
    body = fragment(name)
    sql = (f"WITH {', '.join(parts)}\n{body}" if parts else body)
    return sql.replace("{as_of}", as_of).replace("{as_of_date}", as_of[:10])
