"""Reference SQL (DuckDB dialect) stating what each relational query returns.

Each file is one query over views named after the tables; the tests run it in DuckDB
over the same Parquet files and compare its rows with the Spark job's. ``:as_of`` marks
the business day of the daily queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str, as_of: str) -> str:
    """The reference SQL of ``name`` with the business day filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    for part in sorted(_HERE.glob("_*.sql")):
        text = text.replace(f"{{{part.stem}}}", part.read_text().strip())
    return text.replace(":as_of", as_of)
