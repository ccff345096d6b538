"""Index of the reference SQL stated beside the operators.

Each operator and source module may define top-level ``<JOB NAME>_SQL`` constants: DuckDB
SQL over the source tables that states what the job of that name returns.
"""

from __future__ import annotations

from types import ModuleType

from ledgerlens.operators import (
    activity,
    ageing,
    allocation,
    assignments,
    balances,
    calendar,
    interest,
    monthly,
    movements,
    quality,
    regional,
    reports,
    statements,
    storage,
)
from ledgerlens.sources import incremental, ledger, published, stays

MODULES: tuple[ModuleType, ...] = (activity, ageing, allocation, assignments, balances, calendar, interest, monthly,
                                   movements, quality, regional, reports, statements, storage, ledger, stays,
                                   incremental, published)


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, for every job that has one."""
    found = {}
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[:-4].lower()] = value
    return found
