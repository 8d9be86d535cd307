WITH tried AS (
    SELECT 'best_map' AS choice, beta_g, beta_i, coalesce(mean_ap, 0) AS reached
    FROM damped_scores WHERE split_name = 'val'
    UNION ALL
    SELECT 'best_mrr', beta_g, beta_i, coalesce(mean_rr, 0) FROM damped_scores WHERE split_name = 'val'
),
chosen AS (
    SELECT choice, beta_g, beta_i
    FROM (FROM tried QUALIFY reached >= max(reached) OVER (PARTITION BY choice) - 1e-12)
    QUALIFY row_number() OVER (PARTITION BY choice ORDER BY beta_g, beta_i) = 1
    UNION ALL SELECT 'pinned', 1000, 100000
)
SELECT choice, split_name, beta_g, beta_i, mean_ap, mean_rr
FROM chosen JOIN damped_scores USING (beta_g, beta_i)
WHERE choice = 'pinned' OR split_name <> 'train'
