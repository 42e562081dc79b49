"""Reference SQL for the published queries, for checking results with DuckDB.

Each ``<query>.sql`` file beside the query's code (here and in ``streaming``) states a query's result in plain SQL
over the raw tables (registered as views under their own names). The shared
models in ``order_models.sql`` are prepended as common table expressions, so a
query file may use ``cur_orders``, ``stg_customers``, ``fact`` and the rest.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")
_SHARED = "order_models.sql"


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in folder.glob("*.sql") if p.name != _SHARED}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """Full DuckDB statement stating the result of query ``name``."""
    body = _files()[name].read_text().strip().rstrip(";")
    shared = (_HERE / _SHARED).read_text().strip()
    shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
    return f"WITH {shared}\nSELECT * FROM (\n{body}\n) AS result"
