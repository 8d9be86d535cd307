SELECT split_name, user_id, rmsid_int, count(DISTINCT listened_at) AS ratings
FROM splits LEFT JOIN item_numbers USING (item_id)
GROUP BY ALL
