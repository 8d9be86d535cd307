SELECT item_id, listens, num_users FROM train_items
