"""Table maintenance. Run only while no other job is writing to the tables."""

from __future__ import annotations

from dataclasses import replace

from tallyhouse.storage import files
from tallyhouse.storage.table import Table

MAX_FOLDERS = 32


def compact(table: Table, max_folders: int = MAX_FOLDERS) -> list[int]:
    """Compact each partition that spans more than `max_folders` folders. Return the rewritten partitions."""
    fragmented = [
        partition
        for partition in table.partitions
        if len(table.live_folders(partition)) > max_folders
    ]
    for partition in fragmented:
        compaction_spec = replace(
            table.spec, partition_by=str(partition), rebalance=True
        )
        table.publish(
            table.stage(table.read([partition]), compaction_spec), [partition]
        )
    return fragmented


def list_superseded_folders(table: Table) -> list[str]:
    """Return the unreferenced paths left by earlier table versions and interrupted writes."""
    live_dirs = set(table.live_folders())
    live_parent_dirs = {name.rpartition("/")[0] for name in live_dirs}
    candidates = []
    for write_dir in (
        f"data/{name}" for name in files.list_names(table.spark, f"{table.path}/data")
    ):
        if write_dir in live_parent_dirs:
            candidates += [
                f"{write_dir}/{name}"
                for name in files.list_names(table.spark, f"{table.path}/{write_dir}")
            ]
        else:
            candidates.append(write_dir)
    return [f"{table.path}/{name}" for name in candidates if name not in live_dirs]
