SELECT split_name, user_id,
    coalesce(list(item_id ORDER BY item_id) FILTER (rmsid_int IS NOT NULL), []) AS ground_truth,
    count(item_id) FILTER (rmsid_int IS NULL) AS cold_items
FROM heard LEFT JOIN item_numbers USING (item_id)
WHERE split_name <> 'train'
GROUP BY ALL
