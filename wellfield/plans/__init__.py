"""The batch jobs, by field of work.

Every job is a function of a session and a source (a location, or tables already opened) and returns
its result as a DataFrame. Jobs that write also take a ``target`` store; without one they write to
a new folder in the shared scratch space.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_reference_sql(job: Callable) -> str | None:
    """What ``job`` returns, stated in DuckDB's SQL, if a file ``<name>.sql`` lies beside it."""
    file = resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
