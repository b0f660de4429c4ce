"""Reference SQL for DuckDB, used to check the Spark jobs.

Each ``<name>.sql`` file in ``sql/`` holds the final SELECT of one job.
``star_ctes.sql`` defines the star tables as common table expressions over
the raw extract tables; :func:`reference_sql` prefixes every query with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    if not SQL_DIR.is_dir():
        return {}
    ctes = (SQL_DIR / "star_ctes.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem == "star_ctes":
            continue
        body = path.read_text().strip()
        if body.upper().startswith("WITH "):
            # The query's own CTEs continue the shared list.
            body = "," + body[4:]
        out[path.stem] = f"WITH {ctes}\n{body}"
    return out
