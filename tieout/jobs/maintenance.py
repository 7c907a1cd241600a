"""Periodic warehouse maintenance. Run only while no other job is writing."""

from tieout.plans.parallel import run_in_parallel
from tieout.sources.staged import StagedTable
from tieout.sources.tables import KeyedTable
from tieout.sources.warehouse import Warehouse


def compact(warehouse: Warehouse) -> list[str]:
    """Compact every table's pending upserts and return the expired folders that new readers no longer need.

    Deletion is left to the owner's retention policy, because active readers may still be using those folders.
    """
    tables = warehouse.tables().values()
    run_in_parallel(
        warehouse.spark,
        *(
            table.compact
            for table in tables
            if isinstance(table, KeyedTable | StagedTable)
        )
    )
    return [folder for table in tables for folder in table.expired_folders()]
