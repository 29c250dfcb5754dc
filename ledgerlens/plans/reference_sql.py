"""Reference SQL for the analyses, one ``<query>.sql`` file beside the code that computes it.

Each statement runs on DuckDB over views named after the tables (``regions``,
``customer_nodes``, ``customer_transactions``, ``txn_feed``) and states the query's result
from its plain definition, without the rewrites the Spark code uses, so comparing the two
checks those rewrites. Queries without an exact answer (approximations) have no file.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = ("plans", "sources", "streaming")


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for f in sorted((_PACKAGE / folder).glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
