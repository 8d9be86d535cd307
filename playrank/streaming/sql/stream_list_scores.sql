SELECT model_name, count(ap) AS users, coalesce(sum(hits), 0)::BIGINT AS hits, avg(ap) AS mean_ap, avg(rr) AS mean_rr
FROM models LEFT JOIN list_scores USING (model_name)
GROUP BY ALL
