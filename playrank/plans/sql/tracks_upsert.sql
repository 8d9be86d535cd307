WITH reduced AS (
    FROM (SELECT 1 AS delivery, * FROM tracks_train UNION ALL SELECT 2, * FROM tracks_test)
    WHERE recording_msid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery, recording_msid
        ORDER BY recording_mbid NULLS LAST, artist_name NULLS LAST, track_name NULLS LAST
    ) = 1
)
SELECT recording_msid, artist_name, track_name, recording_mbid,
    CASE WHEN delivery = 1 THEN 'kept'
         WHEN count(*) OVER recording = 1 THEN 'inserted'
         WHEN count(DISTINCT [artist_name, track_name, recording_mbid]) OVER recording = 1 THEN 'unchanged'
         ELSE 'updated' END AS change_kind
FROM reduced
WINDOW recording AS (PARTITION BY recording_msid)
QUALIFY delivery = max(delivery) OVER recording
