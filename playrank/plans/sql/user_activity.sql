SELECT user_id, count(*) AS listens, count(DISTINCT recording_msid) AS recordings,
    min(listened_at) AS first_at, max(listened_at) AS last_at,
    count(*) / (SELECT count(*) FROM interactions_train) AS listen_share
FROM interactions_train GROUP BY user_id
