SELECT user_id, pos, item_id, score FROM model_lists
