SELECT user_id, item_id, count(DISTINCT listened_at) AS ratings, max(listened_at) AS last_at
FROM test_listens WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
