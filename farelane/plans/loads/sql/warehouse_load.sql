-- The tables after a single run, which knows only the latest route snapshot.
SELECT * FROM table_counts__only_run
