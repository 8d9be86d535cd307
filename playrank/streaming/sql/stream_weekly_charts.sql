SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY num_users DESC, item_id)::INT AS pos,
    item_id, num_users
FROM (
    SELECT date_trunc('week', listened_at)::DATE AS week_start, item_id, count(DISTINCT user_id) AS num_users
    FROM test_listens WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND listened_at IS NOT NULL GROUP BY ALL
)
QUALIFY pos <= 100
