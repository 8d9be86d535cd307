WITH complete AS (FROM history WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND listened_at IS NOT NULL),
measures AS (
    SELECT 'listens_per_user' AS measure_name, count(*) AS amount FROM complete GROUP BY user_id
    UNION ALL SELECT 'users_per_item', count(DISTINCT user_id) FROM complete GROUP BY item_id
    UNION ALL SELECT 'rating', count(DISTINCT listened_at) FROM complete GROUP BY user_id, item_id
),
sorted AS (
    SELECT measure_name, count(amount) AS population, list(amount ORDER BY amount) AS amounts
    FROM unnest(['listens_per_user', 'users_per_item', 'rating']) names(measure_name)
    LEFT JOIN measures USING (measure_name)
    GROUP BY ALL
)
SELECT measure_name, permille, population, amounts[(population * permille + 999) // 1000] AS est_value
FROM sorted, unnest([500, 900, 990, 999]) asked(permille)
