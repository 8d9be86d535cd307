WITH sizes AS (
    SELECT split_name, count(DISTINCT [user_id]) FILTER (item_id IS NOT NULL) AS users
    FROM (VALUES ('val'), ('test')) names(split_name) LEFT JOIN heard USING (split_name)
    GROUP BY ALL
)
SELECT model_name, split_name, users, count(pos) AS hits, count(pos) / nullif(100 * users, 0) AS precision_at_100
FROM (FROM models, sizes) LEFT JOIN (FROM entries JOIN heard USING (user_id, item_id)) USING (model_name, split_name)
GROUP BY model_name, split_name, users
