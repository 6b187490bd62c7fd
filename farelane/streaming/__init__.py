"""Structured Streaming jobs that keep stored tables up to date.

Each ``start_*`` function takes a streaming DataFrame and a warehouse, and returns the running query.
Without ``every``, the query processes all available data and stops; with a trigger interval such as "1 minute",
it keeps running. Restarting it on the same warehouse resumes without losing or duplicating rows.

Each micro-batch writes only its own rows, to a separate folder. ``Warehouse.live`` merges those batches on
read, and compaction merges them into the stored table, either at the end of a run or in the nightly ``compact``.

Only ``closed_windows`` trades completeness for bounded state. The other jobs accept arbitrarily late data,
so their final output is independent of arrival order and batch boundaries.
"""
