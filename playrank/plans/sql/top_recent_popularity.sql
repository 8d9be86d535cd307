WITH latest AS (
    SELECT item_id, (epoch_us(TIMESTAMP '2019-01-01') - epoch_us(max(listened_at))) / 86400e6 AS age
    FROM history
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND listened_at < TIMESTAMP '2019-01-01'
    GROUP BY user_id, item_id
)
SELECT row_number() OVER (ORDER BY score DESC, item_id)::INT AS pos, *
FROM (SELECT item_id, count(*) AS listeners, sum(pow(0.5, age / 90)) AS score FROM latest GROUP BY ALL)
QUALIFY pos <= 100
