"""Expected results of the jobs in SQL, for checking them against another engine.

Each ``sql/<job>.sql`` states in plain SQL what the job of that name returns,
over views named after the source tables.  The size estimate's SQL gives the
exact counts the estimate approximates.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose result SQL gives only approximately.
APPROXIMATE = ("dimension_size_estimate",)


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def exact_names() -> list[str]:
    return [n for n in names() if n not in APPROXIMATE]
