"""Reference SQL for the queries whose result plain SQL can state exactly.

The SQL is DuckDB SQL over the raw tables registered as views under their own names; it lives
beside each plan module (``*_sql.py``) and the tests compare each query's DataFrame with it.
"""

from __future__ import annotations

from cardsentry.plans import evaluation_sql, preparation_sql, profiling_sql, serving_sql


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every query with a reference SQL statement."""
    out: dict[str, str] = {}
    for module in (evaluation_sql, preparation_sql, profiling_sql, serving_sql):
        out.update(module.QUERIES)
    return out
