WITH RECURSIVE links AS (
    SELECT DISTINCT recording_msid, nullif(recording_mbid, '') AS mbid
    FROM (FROM tracks_train UNION ALL FROM tracks_test) WHERE recording_msid IS NOT NULL
),
reached(recording_msid, other) AS (
    SELECT recording_msid, recording_msid FROM links
    UNION
    SELECT reached.recording_msid, b.recording_msid
    FROM reached JOIN links a ON a.recording_msid = reached.other JOIN links b ON b.mbid = a.mbid
)
SELECT reached.recording_msid, min(other) AS cluster_id,
    count(DISTINCT other) AS cluster_size, count(DISTINCT mbid) AS cluster_mbids
FROM reached JOIN links ON links.recording_msid = reached.other
GROUP BY ALL
