SELECT item_id, row_number() OVER (ORDER BY batch, item_id)::INT AS rmsid_int,
    ['train', 'val', 'test'][batch] AS added_in
FROM (
    SELECT item_id, min(list_position(['train', 'val', 'test'], split_name)) AS batch
    FROM heard WHERE item_id IS NOT NULL GROUP BY ALL
)
