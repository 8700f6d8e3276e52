"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes the same result as the job of that name over
the raw tables registered as views under their table names. A file whose first
line is ``-- include: <name>, ...`` is prefixed with the shared common table
expressions of those files, in order. The tests run these statements in DuckDB and
compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The full statement of ``<name>.sql``, with its shared CTEs resolved."""
    text = (_HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- include:"):
        names = [n.strip() for n in first.split(":", 1)[1].split(",")]
        shared = ",\n".join((_HERE / f"{n}.sql").read_text().strip() for n in names)
        return f"WITH {shared}\n{rest}"
    return text


def available() -> list[str]:
    """Names of all reference statements (shared CTE files excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_ctes"))
