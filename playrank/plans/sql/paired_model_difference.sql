WITH served AS (FROM list_scores SEMI JOIN external_recs USING (user_id, model_name))
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS users,
    count(*) FILTER (a.ap - b.ap > 1e-12) AS wins, count(*) FILTER (a.ap - b.ap < -1e-12) AS losses,
    avg(a.ap - b.ap) AS mean_diff, stddev_samp(a.ap - b.ap) / sqrt(count(*)) AS std_error
FROM served a JOIN served b ON a.user_id = b.user_id AND a.model_name < b.model_name
GROUP BY ALL
