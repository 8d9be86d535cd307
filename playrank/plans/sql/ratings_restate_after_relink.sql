WITH relinked AS (
    SELECT user_id, listened_at, item_id AS old_item,
        if(link.recording_msid IS NULL, item_id, coalesce(link.mbid, link.recording_msid)) AS new_item
    FROM history LEFT JOIN links_test link USING (recording_msid)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND listened_at IS NOT NULL
)
SELECT user_id, item_id, old_ratings, new_ratings,
    CASE WHEN old_ratings IS NULL THEN 'insert' WHEN new_ratings IS NULL THEN 'delete' ELSE 'update' END AS change_kind
FROM (SELECT user_id, old_item AS item_id, count(DISTINCT listened_at) AS old_ratings FROM relinked GROUP BY ALL)
FULL JOIN (SELECT user_id, new_item AS item_id, count(DISTINCT listened_at) AS new_ratings FROM relinked GROUP BY ALL)
    USING (user_id, item_id)
WHERE old_ratings IS DISTINCT FROM new_ratings
