WITH complete AS (FROM heard WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
known AS (FROM complete WHERE split_name = 'train'),
marked AS (
    SELECT *,
        user_id NOT IN (SELECT user_id FROM known) AS cold_user,
        item_id NOT IN (SELECT item_id FROM known) AS cold_item,
        EXISTS (FROM known WHERE known.user_id = pair.user_id AND known.item_id = pair.item_id) AS repeated
    FROM complete pair
)
SELECT split_name, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS item_count, count(user_id) AS pairs,
    count(DISTINCT user_id) FILTER (cold_user) AS cold_users,
    count(DISTINCT item_id) FILTER (cold_item) AS cold_items,
    count(*) FILTER (cold_user OR cold_item) AS cold_pairs,
    count(*) FILTER (repeated) AS repeat_pairs,
    count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT cold_user AND NOT cold_item) AS unreachable_users
FROM (VALUES ('val'), ('test')) names(split_name) LEFT JOIN marked USING (split_name)
GROUP BY ALL
