WITH hits AS (
    SELECT *, row_number() OVER (PARTITION BY split_name, user_id ORDER BY pos) AS nth
    FROM heard JOIN listener_list USING (item_id)
),
scores AS (SELECT split_name, user_id, avg(nth / pos) AS ap, 1 / min(pos) AS rr FROM hits GROUP BY ALL)
SELECT split_name, users,
    coalesce(sum(ap), 0) / nullif(users, 0) AS mean_ap, coalesce(sum(rr), 0) / nullif(users, 0) AS mean_rr
FROM audiences LEFT JOIN scores USING (split_name)
GROUP BY split_name, users
