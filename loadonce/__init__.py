"""Exactly-once loads of Spark DataFrames into SQL tables.

Each unit of rows is committed in its own transaction, together with a marker
in a ledger table when the ledger guard is on, so a retried task, a rerun job
or a concurrent duplicate run stores every unit once.
"""

from loadonce.operators.guards import CommitHook, DuplicateUnit, InputChanged, LayoutChanged, UnitGuard
from loadonce.operators.load import (append, append_staged, assign_units, create_table, ensure_ledger, load_receipts,
                                     read_jdbc_table, read_table)
from loadonce.operators.schema import UnsupportedColumn, check_schema

__all__ = [
    "append", "append_staged", "read_jdbc_table", "assign_units", "create_table", "ensure_ledger", "load_receipts", "read_table", "check_schema",
    "CommitHook", "DuplicateUnit", "InputChanged", "LayoutChanged", "UnitGuard", "UnsupportedColumn",
]
