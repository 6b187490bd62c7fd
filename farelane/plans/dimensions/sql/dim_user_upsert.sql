-- Each user after the second delivery, and what that delivery did to the stored row.
SELECT
    new.*,
    CASE
        WHEN old.user_id_nk IS NULL THEN 'inserted'
        WHEN new IS DISTINCT FROM old THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM dim_user AS new
LEFT JOIN dim_user__until_cutoff AS old ON old.user_id_nk = new.user_id_nk
