WITH tracks AS (
    SELECT 'tracks_train' AS table_name, * FROM tracks_train UNION ALL SELECT 'tracks_test', * FROM tracks_test
),
plays AS (
    SELECT 'tracks_train' AS table_name, recording_msid, count(*) AS plays FROM interactions_train GROUP BY ALL
    UNION ALL SELECT 'tracks_test', recording_msid, count(*) FROM interactions_test GROUP BY ALL
),
repeated AS (
    SELECT table_name, recording_msid, count(*) AS track_rows,
        list_sort(list_distinct(list(recording_mbid))) AS mbids, count(DISTINCT [recording_mbid]) > 1 AS conflicting
    FROM tracks WHERE recording_msid IS NOT NULL GROUP BY ALL HAVING track_rows > 1
)
SELECT repeated.*, coalesce(plays, 0) AS listens, coalesce(plays, 0) * (track_rows - 1) AS extra_rows
FROM repeated LEFT JOIN plays USING (table_name, recording_msid)
