WITH totals AS (
    SELECT model_name, count(item_id) AS entries, count(DISTINCT item_id) AS listed_items,
        count(DISTINCT item_id) FILTER (listeners IS NULL) AS unknown_items, coalesce(sum(listeners), 0) AS reach
    FROM models LEFT JOIN entries USING (model_name) LEFT JOIN catalogue USING (item_id)
    GROUP BY ALL
),
exposure AS (
    SELECT model_name, count(pos) AS x,
        row_number() OVER (PARTITION BY model_name ORDER BY count(pos)) AS place,
        count(*) OVER (PARTITION BY model_name) AS n
    FROM (FROM models, catalogue) LEFT JOIN entries USING (model_name, item_id)
    GROUP BY model_name, item_id
)
SELECT model_name, entries, listed_items, unknown_items,
    (listed_items - unknown_items) / (SELECT nullif(count(*), 0) FROM catalogue) AS coverage,
    reach / nullif(entries, 0) AS mean_listeners, gini
FROM totals LEFT JOIN (
    SELECT model_name, sum((2 * place - n - 1) * x) / nullif(sum(n * x), 0) AS gini FROM exposure GROUP BY ALL
) USING (model_name)
