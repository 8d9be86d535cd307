SELECT model_name,
    CASE WHEN plays >= 1000 THEN 1000 WHEN plays >= 100 THEN 100 WHEN plays >= 10 THEN 10
         WHEN plays >= 1 THEN 1 ELSE 0 END AS band_from,
    count(*) AS users, count(*) FILTER (len(recommendations) > 0) AS served_users,
    avg(ap) AS mean_ap, avg(rr) AS mean_rr
FROM list_scores
LEFT JOIN (SELECT user_id, count(*) AS plays FROM interactions_train GROUP BY ALL) USING (user_id)
LEFT JOIN external_recs USING (user_id, model_name)
WHERE user_id IS NOT NULL
GROUP BY ALL
