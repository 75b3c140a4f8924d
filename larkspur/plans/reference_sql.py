"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the query of that name
(DuckDB dialect, the tables registered as views under their own names). Tests
compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Streaming jobs whose final result equals that of a batch query.
SAME_RESULT = {
    "stream_last_interaction": "last_interaction_per_contact",
    "stream_ingest_interactions": "ingest_interactions",
    "stream_stage_moves": "apply_stage_moves",
    "stream_upsert_contacts": "upsert_contacts",
    "stream_insert_orders": "insert_orders_by_email",
}


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return (SQL_DIR / f"{SAME_RESULT.get(name, name)}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted([p.stem for p in SQL_DIR.glob("*.sql")] + list(SAME_RESULT))
