-- The tables after each of two runs. The time dimension keeps the instants of the first.
SELECT 1 AS run_no, * FROM table_counts__first_run
UNION ALL SELECT 2, * FROM table_counts__second_run WHERE table_name <> 'dim_datetime'
UNION ALL SELECT 2, 'dim_datetime', count(*), NULL FROM dim_datetime_incremental
