SELECT user_id,
    count(*) FILTER (split_name = 'train') AS train_rows,
    count(*) FILTER (split_name = 'val') AS val_rows,
    count(*) FILTER (split_name = 'train') / count(*) AS train_share,
    max(listened_at) FILTER (split_name = 'train') AS last_train_at,
    min(listened_at) FILTER (split_name = 'val') AS first_val_at,
    max(tie) AS largest_tie
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, listened_at) AS tie FROM split_history)
GROUP BY user_id
