SELECT beta_g, beta_i, mean_ap, mean_rr FROM damped_scores WHERE split_name = 'val'
