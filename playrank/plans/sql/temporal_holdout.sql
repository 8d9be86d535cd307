SELECT *,
    CASE WHEN year(listened_at) BETWEEN 2015 AND 2018 THEN 'history'
         WHEN year(listened_at) = 2019 THEN 'test'
         ELSE 'rejected' END AS period_name
FROM (
    SELECT 'interactions_train' AS source_table, * FROM interactions_train
    UNION ALL SELECT 'interactions_test', * FROM interactions_test
)
