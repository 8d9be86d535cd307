WITH raw_rows AS (
    SELECT 'interactions_train' AS table_name,
        ['user_id', 'recording_msid', 'listened_at'] AS names,
        [user_id::VARCHAR, recording_msid, listened_at::VARCHAR] AS cells
    FROM interactions_train
    UNION ALL
    SELECT 'interactions_test', ['user_id', 'recording_msid', 'listened_at'],
        [user_id::VARCHAR, recording_msid, listened_at::VARCHAR]
    FROM interactions_test
    UNION ALL
    SELECT 'tracks_train', ['recording_msid', 'artist_name', 'track_name', 'recording_mbid'],
        [recording_msid, artist_name, track_name, recording_mbid]
    FROM tracks_train
    UNION ALL
    SELECT 'tracks_test', ['recording_msid', 'artist_name', 'track_name', 'recording_mbid'],
        [recording_msid, artist_name, track_name, recording_mbid]
    FROM tracks_test
),
declared AS (
    FROM unnest(['interactions_train', 'interactions_test']) t(table_name),
        unnest(['user_id', 'recording_msid', 'listened_at']) c(column_name)
    UNION ALL
    FROM unnest(['tracks_train', 'tracks_test']) t(table_name),
        unnest(['recording_msid', 'artist_name', 'track_name', 'recording_mbid']) c(column_name)
)
SELECT table_name, column_name, count(cells) AS row_count, count(cells) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, count(cells) - count(DISTINCT cells) AS repeated_rows
FROM declared
LEFT JOIN (SELECT table_name, cells, unnest(names) AS column_name, unnest(cells) AS cell FROM raw_rows)
    USING (table_name, column_name)
GROUP BY ALL
