WITH votes AS (
    SELECT user_id, neighbour_id AS item_id, sum(round(cosine::DECIMAL(18, 15), 6))::DECIMAL(18, 6) AS score
    FROM history_pairs JOIN neighbours USING (item_id)
    GROUP BY user_id, neighbour_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS pos, item_id, score
FROM votes ANTI JOIN history_pairs USING (user_id, item_id)
QUALIFY pos <= 100
