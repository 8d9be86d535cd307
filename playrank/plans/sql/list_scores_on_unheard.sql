WITH truth AS (
    FROM test_pairs ANTI JOIN history_pairs USING (user_id, item_id) WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
remaining AS (
    SELECT model_name, user_id, item_id, row_number() OVER (PARTITION BY model_name, user_id ORDER BY pos) AS place
    FROM entries ANTI JOIN history_pairs USING (user_id, item_id)
),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY place) AS nth
    FROM remaining JOIN truth USING (user_id, item_id)
),
scores AS (SELECT model_name, user_id, avg(nth / place) AS ap, 1 / min(place) AS rr FROM hits GROUP BY ALL),
removed AS (
    SELECT model_name, count(*) AS gone
    FROM entries JOIN history_pairs USING (user_id, item_id) SEMI JOIN truth USING (user_id) GROUP BY ALL
)
SELECT model_name, users, coalesce(gone, 0) AS removed_entries,
    coalesce(sum(ap), 0) / nullif(users, 0) AS mean_ap, coalesce(sum(rr), 0) / nullif(users, 0) AS mean_rr
FROM models LEFT JOIN removed USING (model_name) LEFT JOIN scores USING (model_name),
    (SELECT count(DISTINCT truth.user_id) AS users FROM truth)
GROUP BY model_name, users, gone
