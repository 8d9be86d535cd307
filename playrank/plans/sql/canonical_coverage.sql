WITH matched AS (
    SELECT 'interactions_train' AS table_name, listen.recording_msid, link.recording_msid AS found, mbid
    FROM interactions_train listen LEFT JOIN links_train link USING (recording_msid)
    UNION ALL
    SELECT 'interactions_test', listen.recording_msid, link.recording_msid, mbid
    FROM interactions_test listen LEFT JOIN links_test link USING (recording_msid)
),
outcomes AS (
    SELECT table_name,
        CASE WHEN recording_msid IS NULL THEN 'no_id' WHEN found IS NULL THEN 'no_track'
             WHEN mbid IS NULL THEN 'no_mbid' ELSE 'canonical' END AS outcome,
        count(*) AS listens, count(DISTINCT recording_msid) AS recordings
    FROM matched GROUP BY ALL
)
SELECT *, listens / sum(listens) OVER (PARTITION BY table_name) AS listen_share FROM outcomes
