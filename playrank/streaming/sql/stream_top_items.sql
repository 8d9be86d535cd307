WITH counts AS (
    SELECT item_id, count(*) AS listens, count(DISTINCT user_id) AS num_users
    FROM test_listens WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY score DESC, item_id)::INT AS pos,
    item_id, listens, num_users, score
FROM (
    SELECT 'listeners' AS list_name, *, num_users::DOUBLE AS score FROM counts
    UNION ALL SELECT 'damped', *, (listens - 1 / 1001) / (num_users + 100000) FROM counts
)
QUALIFY pos <= 100
