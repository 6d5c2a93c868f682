"""DuckDB SQL stating what each exactly-defined job returns, for testing the Spark jobs.

Each ``sql/<job>.sql`` file is one SELECT over the cleaning CTEs in ``sql/_prelude.sql`` and
``sql/_movements.sql``; the CTEs read views named like the landed tables (flights, tickets, airports,
leg_times).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def job_sql(name: str) -> str:
    """Full statement for one job: the cleaning CTEs followed by the job's SELECT."""
    return "".join((SQL_DIR / f"{part}.sql").read_text() for part in ("_prelude", "_movements", name))


def all_sql() -> dict[str, str]:
    return {p.stem: job_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
