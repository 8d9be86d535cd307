WITH hits AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos NULLS LAST) AS nth
    FROM test_pairs LEFT JOIN model_lists USING (user_id, item_id)
),
scores AS (SELECT user_id, coalesce(avg(nth / pos), 0) AS ap, coalesce(1 / min(pos), 0) AS rr FROM hits GROUP BY ALL)
SELECT 'all' AS user_scope, count(*) AS users, avg(ap) AS mean_ap, avg(rr) AS mean_rr FROM scores
UNION ALL
SELECT 'known', count(*), avg(ap), avg(rr) FROM scores SEMI JOIN user_factors USING (user_id)
