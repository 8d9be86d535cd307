SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY points DESC, item_id)::INT AS pos,
    item_id, points, models
FROM (SELECT user_id, item_id, sum(101 - pos)::BIGINT AS points, count(*) AS models FROM entries GROUP BY ALL)
QUALIFY pos <= 100
