WITH cases AS (FROM models, unnest([1, 10, 50, 100]) asked(cutoff)),
scores AS (
    SELECT model_name, cutoff, user_id, truth_size, least(cutoff, truth_size) AS attainable, count(*) AS hits,
        min(pos) AS first_hit, sum(nth / pos) AS precisions, sum(1 / log2(pos + 1)) AS gain
    FROM cases JOIN list_hits USING (model_name) JOIN test_users USING (user_id)
    WHERE pos <= cutoff GROUP BY ALL
)
SELECT model_name, cutoff,
    coalesce(sum(hits / cutoff), 0) / users AS mean_precision,
    coalesce(sum(hits / truth_size), 0) / users AS mean_recall,
    coalesce(sum(1 / first_hit), 0) / users AS mean_rr,
    coalesce(sum(precisions / hits), 0) / users AS mean_ap,
    coalesce(sum(precisions / attainable), 0) / users AS mean_ap_standard,
    coalesce(sum(gain / list_sum([1 / log2(p + 2) FOR p IN range(attainable)])), 0) / users AS mean_ndcg
FROM cases LEFT JOIN scores USING (model_name, cutoff),
    (SELECT nullif(count(*), 0) AS users FROM test_users WHERE truth_size > 0)
GROUP BY model_name, cutoff, users
