"""Reference SQL of the queries, for checking the Spark plans against DuckDB.

Each ``<name>.sql`` file beside this module states what one query returns for
period 1, over views named like the input tables.  Shared CTE fragments are
written as ``{fragment}`` placeholders and filled in here.
"""

from __future__ import annotations

from importlib import resources

FRAGMENTS = ("period_ledger", "illicit_list", "selected_addresses", "stand_in_scores")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """SQL text of query ``name`` with its shared fragments filled in."""
    text = _read(name)
    for fragment in FRAGMENTS:
        marker = "{" + fragment + "}"
        if marker in text:
            text = text.replace(marker, _read(fragment).strip())
    return text


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    root = resources.files(__package__)
    return sorted(p.name[:-4] for p in root.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in FRAGMENTS)
