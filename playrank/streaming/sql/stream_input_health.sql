SELECT listened_at::DATE AS listen_day, count(*) AS row_count,
    count(*) - count(user_id) AS null_users, count(*) - count(listen.recording_msid) AS null_recordings,
    count(*) - count(DISTINCT (user_id, listen.recording_msid, listened_at)) AS repeated_rows,
    count(listen.recording_msid) - count(link.recording_msid) AS unmatched_rows
FROM interactions_test listen LEFT JOIN links_test link USING (recording_msid)
GROUP BY ALL
