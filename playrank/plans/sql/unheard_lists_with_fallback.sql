WITH candidates AS (
    SELECT *, 'model' AS origin FROM model_scores
    UNION ALL
    SELECT user_id, item_id, listeners, 'popular'
    FROM (FROM test_users ANTI JOIN user_factors USING (user_id) WHERE user_id IS NOT NULL), catalogue
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS pos,
    item_id, score, origin
FROM candidates ANTI JOIN history_pairs USING (user_id, item_id)
QUALIFY pos <= 100
