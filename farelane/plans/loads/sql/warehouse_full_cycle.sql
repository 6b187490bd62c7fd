-- The facts after a cycle on what had arrived by the cutoff, and after one on everything, messages included.
SELECT 1 AS cycle_no, * FROM route_version_totals__until_cutoff
UNION ALL SELECT 2, * FROM route_version_totals__of_archive_and_messages
