"""A single-writer lock for tables that concurrent writes would corrupt."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from tieout.sources.folders import glob, passing_folder
from tieout.sources.tables import VersionedTable
from tieout.sources.warehouse import OutOfOrderError

_MAX_POLL_ATTEMPTS = 20
_POLL_INTERVAL_SECONDS = 0.1


class TableBusyError(OutOfOrderError):
    """Another job is writing to the table. Nothing was changed, so the call is safe to retry."""


@contextmanager
def sole_writer(table: VersionedTable, tag: str = "") -> Iterator[None]:
    """Lock ``table`` for a block that reads it and then writes with ``tag``. Raise if another writer holds the lock.

    Each writer creates a lock marker before listing the others, so two writers cannot both miss each other. On a
    conflict, the one whose marker sorts first waits briefly for the other to back off. A stale marker left by a killed
    writer blocks everything except a retry with the same tag, and is ignored once that retry has committed.
    """
    lock_folder = f"{table.path}/_writers"

    def is_conflict(lock_name: str) -> bool:
        lock_tag = unquote(lock_name.rpartition("-")[0])
        return lock_name != own_lock and not (
            lock_tag and (lock_tag == tag or table.has(lock_tag))
        )

    with passing_folder(
        table.spark, f"{lock_folder}/{quote(tag, safe='')}-"
    ) as lock_path:
        own_lock = lock_path.rpartition("/")[2]
        for _ in range(_MAX_POLL_ATTEMPTS):
            conflicts = sorted(
                filter(
                    is_conflict,
                    (
                        p.rpartition("/")[2]
                        for p in glob(table.spark, f"{lock_folder}/*")
                    ),
                )
            )
            if not conflicts or conflicts[0] < own_lock:
                break
            time.sleep(_POLL_INTERVAL_SECONDS)
        if conflicts:
            raise TableBusyError(
                f"another job is writing; if it has died, repeat it or remove {lock_folder}/{conflicts[0]}"
            )
        yield
