SELECT user_id, recording_msid, count(*) AS listens, count(DISTINCT listened_at) AS instants
FROM interactions_train GROUP BY ALL
