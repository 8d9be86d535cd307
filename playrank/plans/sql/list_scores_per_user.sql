SELECT model_name, user_id, truth_size, hits, ap, rr FROM list_scores
