-- The instants stored after two runs, and the run that added each.
SELECT
    ts,
    CASE WHEN old.ts IS NULL THEN 2 ELSE 1 END AS added_in_run,
    coalesce(old.time_sk, new.time_sk) AS time_sk,
    old.time_sk AS previous_time_sk
FROM dim_datetime AS new
FULL JOIN dim_datetime__until_cutoff AS old USING (ts)
