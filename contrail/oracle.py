"""Plain-SQL statements of what some reports return, for checking them with another engine.

Each ``<name>.sql`` file beside a report's module states that report's result in portable
SQL over tables registered under their own names (``judgments``, ``gold_tweets``, ...).
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in ("contrail.plans", "contrail.sources"):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


ORACLE_SQL: dict[str, str] = _load()
