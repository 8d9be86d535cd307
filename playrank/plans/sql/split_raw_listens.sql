SELECT user_id, recording_msid, listened_at, percent_rank, split_name FROM split_history
