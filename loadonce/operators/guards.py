"""Duplicate policies ("guards") and the hooks a load runs around each unit's commit.

A guard decides whether a unit may be committed.  It runs on the executor, on
the unit's open connection, after the unit's rows are sent and before the
commit, so it can look at the uncommitted rows.  Raising :class:`DuplicateUnit`
reports the unit as already loaded: its rows are rolled back and the load skips
it or fails, per ``on_duplicate``.  Any other error fails the task.

Built-in guards are ``"none"`` (the default: nothing is recorded, so a repeated
write stores the rows again) and ``"ledger"`` (a marker row per unit in a
uniquely keyed table, written in the unit's own transaction).  A custom guard
is any object with a ``before_commit(job_id, unit_id, connection)`` method, or
the string ``"custom:module:Class"`` naming a class with a no-argument
constructor.
"""

from __future__ import annotations

import base64
import importlib
import sys
from typing import Any

from pyspark import cloudpickle


class DuplicateUnit(Exception):
    """The unit is already loaded; raised by a guard to veto its commit."""


class LayoutChanged(ValueError):
    """A rerun of a job differs from what the job pinned on its first run."""


class InputChanged(RuntimeError):
    """A unit marked as loaded now holds a different number of rows."""


class UnitGuard:
    """Base class for user duplicate policies."""

    def before_commit(self, job_id: str, unit_id: int, connection: Any) -> None:  # pragma: no cover - interface
        """Raise :class:`DuplicateUnit` to veto the unit; return to let it commit."""


class CommitHook:
    """Called after a unit's transaction has committed, e.g. to publish a receipt.

    An error here fails the task although the unit is stored, which is the
    case a guard must make harmless on the retry.
    """

    def after_commit(self, job_id: str, unit_id: int, row_count: int) -> None:  # pragma: no cover - interface
        pass


def resolve_guard(spec: Any) -> tuple[str, Any]:
    """Return ``(kind, guard_object)`` for a guard option.

    ``None`` and ``"none"`` give ``("none", None)``; ``"ledger"`` gives
    ``("ledger", None)``; ``"custom:mod:Class"`` or an object with
    ``before_commit`` gives ``("custom", instance)``.  Names are matched
    without regard to case or surrounding white space.
    """
    if spec is None:
        return "none", None
    if isinstance(spec, str):
        text = spec.strip()
        low = text.lower()
        if low in ("", "none"):
            return "none", None
        if low == "ledger":
            return "ledger", None
        if low.startswith("custom:"):
            module, _, cls = text[len("custom:"):].partition(":")
            if not module or not cls:
                raise ValueError(f"custom guard must be custom:module:Class, got {spec!r}")
            obj = getattr(importlib.import_module(module), cls)()
            return "custom", obj
        raise ValueError(f"unknown guard {spec!r}; use none, ledger or custom:module:Class")
    if callable(getattr(spec, "before_commit", None)):
        return "custom", spec
    raise TypeError(f"a guard needs a before_commit(job_id, unit_id, connection) method: {spec!r}")


def dump_object(obj: Any) -> str:
    """Serialise a user object for the executors, by value unless it is ours."""
    module = type(obj).__module__
    if module and not module.startswith("loadonce") and module in sys.modules and module != "builtins":
        cloudpickle.register_pickle_by_value(sys.modules[module])
    return base64.b64encode(cloudpickle.dumps(obj)).decode("ascii")


def load_object(text: str) -> Any:
    return cloudpickle.loads(base64.b64decode(text.encode("ascii")))
