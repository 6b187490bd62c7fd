"""Maintenance for tables fragmented by many small appends."""

from collections import Counter

from farelane.sources.tables import StoredTable, partition_of, filter_partition_folders


def compact(table: StoredTable) -> None:
    """Compact each partition that spans multiple folders. Concurrently appended rows are preserved."""
    folders = table.folders()
    counts = Counter(map(partition_of, folders))
    if fragmented := filter_partition_folders(
        folders, (partition for partition, count in counts.items() if count > 1)
    ):
        table.publish(
            table.draft(table.rows_in(fragmented)).folders, removed=fragmented
        )


def find_unused_folders(table: StoredTable) -> list[str]:
    """Return the URIs of folders not referenced by the current table version, for a retention job to expire."""
    referenced = {folder.partition("/")[0] for folder in table.folders()}
    return [
        (table.root / name).uri
        for name in table.root.names()
        if "=" in name and name not in referenced
    ]
