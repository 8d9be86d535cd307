WITH user_numbers AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_int
    FROM (SELECT DISTINCT user_id FROM train WHERE user_id IS NOT NULL)
),
cells AS (
    SELECT split_name, user_id, user_int, rmsid_int, count(DISTINCT listened_at) AS rating
    FROM splits JOIN user_numbers USING (user_id) JOIN item_numbers USING (item_id)
    GROUP BY ALL
)
SELECT split_name, user_id, user_int,
    list(rmsid_int ORDER BY rmsid_int) AS item_ints, list(rating ORDER BY rmsid_int) AS ratings
FROM cells GROUP BY ALL
