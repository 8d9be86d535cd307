SELECT DISTINCT user_id, recording_msid, listened_at, item_id FROM test_listens
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL AND listened_at IS NOT NULL
