WITH dated AS (
    SELECT DISTINCT year(listened_at) AS listen_year, user_id, item_id
    FROM all_listens WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
years AS (FROM unnest([2016, 2017, 2018, 2019]) asked(test_year)),
lists AS (
    SELECT test_year AS listen_year, item_id,
        row_number() OVER (PARTITION BY test_year ORDER BY count(DISTINCT user_id) DESC, item_id) AS pos
    FROM years JOIN dated ON dated.listen_year >= 2015 AND dated.listen_year < test_year
    GROUP BY test_year, item_id QUALIFY pos <= 100
),
hits AS (
    SELECT *, row_number() OVER (PARTITION BY listen_year, user_id ORDER BY pos NULLS LAST) AS nth
    FROM dated LEFT JOIN lists USING (listen_year, item_id)
),
scores AS (
    SELECT listen_year, user_id, coalesce(avg(nth / pos), 0) AS ap, coalesce(1 / min(pos), 0) AS rr
    FROM hits GROUP BY ALL
)
SELECT test_year, count(user_id) AS users, avg(ap) AS mean_ap, avg(rr) AS mean_rr
FROM years LEFT JOIN scores ON listen_year = test_year
GROUP BY ALL
