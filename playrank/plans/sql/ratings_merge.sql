SELECT user_id, item_id, count(DISTINCT listened_at) AS ratings,
    count(DISTINCT listened_at) - count(DISTINCT listened_at) FILTER (is_stored) AS added
FROM (SELECT *, true AS is_stored FROM history UNION ALL SELECT *, false FROM test_listens)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND listened_at IS NOT NULL
GROUP BY ALL
