WITH kinds AS (
    SELECT 'canonical' AS id_kind, * FROM heard
    UNION SELECT 'raw', split_name, user_id, recording_msid FROM splits
),
reach AS (
    SELECT id_kind, item_id, row_number() OVER (PARTITION BY id_kind ORDER BY count(user_id) DESC, item_id) AS pos
    FROM kinds WHERE split_name = 'train' AND item_id IS NOT NULL GROUP BY id_kind, item_id
),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY id_kind, split_name, user_id ORDER BY pos) AS nth
    FROM kinds JOIN reach USING (id_kind, item_id) WHERE pos <= 100
),
scores AS (SELECT id_kind, split_name, user_id, avg(nth / pos) AS ap, 1 / min(pos) AS rr FROM hits GROUP BY ALL),
sizes AS (
    SELECT id_kind, count(item_id) AS train_items
    FROM unnest(['raw', 'canonical']) names(id_kind) LEFT JOIN reach USING (id_kind) GROUP BY ALL
)
SELECT id_kind, split_name, train_items,
    coalesce(sum(ap), 0) / nullif(users, 0) AS mean_ap, coalesce(sum(rr), 0) / nullif(users, 0) AS mean_rr
FROM (FROM sizes, audiences WHERE split_name <> 'train') LEFT JOIN scores USING (id_kind, split_name)
GROUP BY id_kind, split_name, train_items, users
