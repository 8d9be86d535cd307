SELECT user_id, item_id, listened_at, percent_rank, split_name FROM splits
