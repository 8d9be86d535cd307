WITH cells AS (
    SELECT count(DISTINCT listened_at) AS rating FROM train
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
)
SELECT num_users, num_items, entries, entries / nullif(num_users * num_items, 0) AS density, max_rating, repeat_entries
FROM (SELECT count(DISTINCT user_id) AS num_users, count(DISTINCT item_id) AS num_items FROM train),
    (SELECT count(*) AS entries, max(rating) AS max_rating, count(*) FILTER (rating > 1) AS repeat_entries FROM cells)
