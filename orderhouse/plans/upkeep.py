"""Store maintenance jobs. Run these only while no other job is writing to the store."""

from __future__ import annotations

from orderhouse.sources.store import Store, TableFiles


def compact(store: Store, max_folders: int = 8) -> None:
    """Compact each date partition or unpartitioned table with more than ``max_folders`` folders."""
    snapshot = store.snapshot()
    compacted = [
        _compact_table(files, max_folders) for files in snapshot.tables.values()
    ]
    if compacted != list(snapshot.tables.values()):
        snapshot.publish(*compacted)


def find_unused_folders(store: Store, keep_versions: int = 3) -> list[str]:
    """List the folders that no retained version references: replaced, rejected or abandoned data.

    Nothing is deleted. When deletion is safe depends on how long readers run, and on backups.
    """
    if keep_versions < 1:
        raise ValueError("The current version must be kept")
    latest = store.snapshot()
    retained = [
        store.snapshot(version)
        for version in range(latest.version + 1)[-keep_versions:]
    ]
    unused = []
    for files in latest.tables.values():
        referenced = {
            folder for snapshot in retained for folder in snapshot[files.table].folders
        }
        all_folders = store.all_folders(files.table).folders
        unused += [
            f"{files.location}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]
    return sorted(unused)


def _compact_table(files: TableFiles, max_folders: int) -> TableFiles:
    store, table = files.store, files.table
    if not table.partition_by:
        is_fragmented = len(files.folders) > max_folders
        return (
            store.write(table, files.read().hint("rebalance"))
            if is_fragmented
            else files
        )
    fragmented_dates = [
        day for day, count in files.folders_per_date().items() if count > max_folders
    ]
    if not fragmented_dates:
        return files
    return files.without(fragmented_dates) + store.write(
        table, files.only(fragmented_dates).read()
    )
