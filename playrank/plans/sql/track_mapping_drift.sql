SELECT recording_msid, a.mbid AS train_mbid, b.mbid AS test_mbid,
    CASE WHEN a.mbid IS NULL THEN 'gained' WHEN b.mbid IS NULL THEN 'lost' ELSE 'moved' END AS change_kind,
    (SELECT count(*) FROM interactions_train listen WHERE listen.recording_msid = a.recording_msid) AS train_listens,
    (SELECT count(*) FROM interactions_test listen WHERE listen.recording_msid = a.recording_msid) AS test_listens
FROM links_train a JOIN links_test b USING (recording_msid)
WHERE a.mbid IS DISTINCT FROM b.mbid
