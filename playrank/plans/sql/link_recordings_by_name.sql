WITH named AS (
    SELECT recording_msid, recording_mbid,
        nullif(lower(trim(regexp_replace(artist_name, ' +', ' ', 'g'), ' ')), '') AS artist,
        nullif(lower(trim(regexp_replace(track_name, ' +', ' ', 'g'), ' ')), '') AS title
    FROM tracks_train WHERE recording_msid IS NOT NULL
)
SELECT unlinked.recording_msid, min(linked.recording_mbid) AS proposed_mbid,
    count(DISTINCT linked.recording_msid) AS supporting_recordings
FROM named unlinked JOIN named linked USING (artist, title)
WHERE linked.recording_mbid IS NOT NULL
    AND unlinked.recording_msid IN (SELECT recording_msid FROM links_train WHERE mbid IS NULL)
GROUP BY ALL HAVING count(DISTINCT linked.recording_mbid) = 1
