SELECT pos, item_id, listens, num_users, score FROM damped_lists WHERE beta_g = 1000 AND beta_i = 100000
