"""Independent SQL statements of what each query returns, for checking the Spark plans.

Each ``<query>.sql`` file states one query's result in DuckDB's dialect over
the tables registered as views under their own names (book_reviews,
review_lines, review_takedowns).  They are written in the direct, joined form
of each definition, so they check the Spark plans independently.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
