WITH spellings AS (
    SELECT coalesce(mbid, recording_msid) AS item_id, artist_name, track_name, count(*) AS uses
    FROM tracks_train JOIN links_train USING (recording_msid) GROUP BY ALL
)
SELECT pos, item_id, num_users, artist_name, track_name
FROM listener_list LEFT JOIN spellings USING (item_id)
QUALIFY row_number() OVER (PARTITION BY pos ORDER BY uses DESC, artist_name NULLS LAST, track_name NULLS LAST) = 1
