WITH
-- A recording's link is its smallest canonical id. A listen's item is that link, or else the recording.
links_train AS (SELECT recording_msid, min(recording_mbid) AS mbid FROM tracks_train GROUP BY ALL),
links_test AS (SELECT recording_msid, min(recording_mbid) AS mbid FROM tracks_test GROUP BY ALL),
history AS (
    SELECT listen.*, coalesce(mbid, recording_msid) AS item_id
    FROM interactions_train listen LEFT JOIN links_train USING (recording_msid)
),
test_listens AS (
    SELECT listen.*, coalesce(mbid, recording_msid) AS item_id
    FROM interactions_test listen LEFT JOIN links_test USING (recording_msid)
),
all_listens AS (FROM history UNION ALL FROM test_listens),

-- The first 80% of each user's history is train, and the rest validation.
ranked_history AS (
    SELECT *, percent_rank() OVER (PARTITION BY user_id ORDER BY listened_at NULLS FIRST) AS percent_rank FROM history
),
split_history AS (SELECT *, if(percent_rank <= 0.8, 'train', 'val') AS split_name FROM ranked_history),
splits AS (FROM split_history UNION ALL SELECT *, NULL, 'test' FROM test_listens),
train AS (FROM split_history WHERE split_name = 'train'),
heard AS (SELECT DISTINCT split_name, user_id, item_id FROM splits),
audiences AS (
    SELECT split_name, count(present) AS users
    FROM (VALUES ('train'), ('val'), ('test')) names(split_name)
    LEFT JOIN (SELECT DISTINCT split_name, user_id, true AS present FROM heard) USING (split_name)
    GROUP BY ALL
),
history_pairs AS (SELECT DISTINCT user_id, item_id FROM history WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
test_pairs AS (SELECT DISTINCT user_id, item_id FROM test_listens),
test_users AS (SELECT user_id, count(item_id) AS truth_size FROM test_pairs GROUP BY ALL),

-- Popularity.
train_items AS (
    SELECT item_id, count(user_id) AS listens, count(DISTINCT user_id) AS num_users
    FROM train WHERE item_id IS NOT NULL GROUP BY ALL
),
item_numbers AS (SELECT item_id, row_number() OVER (ORDER BY item_id)::INT AS rmsid_int FROM train_items),
listener_list AS (
    SELECT row_number() OVER (ORDER BY num_users DESC, item_id)::INT AS pos, * FROM train_items QUALIFY pos <= 100
),
dampings AS (FROM unnest([100, 1000, 10000, 100000]) g(beta_g), unnest([100, 1000, 10000, 100000]) i(beta_i)),
damped_lists AS (
    SELECT *, row_number() OVER (PARTITION BY beta_g, beta_i ORDER BY score DESC, item_id)::INT AS pos
    FROM (SELECT *, (listens - 1 / (1 + beta_g)) / (num_users + beta_i) AS score FROM train_items, dampings)
    QUALIFY pos <= 100
),
damped_user_scores AS (
    SELECT beta_g, beta_i, split_name, user_id, avg(nth / pos) AS ap, 1 / min(pos) AS rr
    FROM (
        SELECT *, row_number() OVER (PARTITION BY beta_g, beta_i, split_name, user_id ORDER BY pos) AS nth
        FROM heard JOIN damped_lists USING (item_id)
    )
    GROUP BY ALL
),
damped_scores AS (
    SELECT beta_g, beta_i, split_name,
        coalesce(sum(ap), 0) / nullif(users, 0) AS mean_ap, coalesce(sum(rr), 0) / nullif(users, 0) AS mean_rr
    FROM (FROM dampings, audiences) LEFT JOIN damped_user_scores USING (beta_g, beta_i, split_name)
    GROUP BY beta_g, beta_i, split_name, users
),

-- Lists of outside models. A hit is an entry that the user heard in test, and nth counts the hits so far.
models AS (SELECT DISTINCT model_name FROM external_recs),
entries AS (
    SELECT model_name, user_id, unnest(recommendations) AS item_id, generate_subscripts(recommendations, 1) AS pos
    FROM external_recs
),
list_hits AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY pos) AS nth
    FROM entries JOIN test_pairs USING (user_id, item_id)
),
list_scores AS (
    SELECT model_name, user_id, truth_size,
        count(pos) AS hits, coalesce(avg(nth / pos), 0) AS ap, coalesce(1 / min(pos), 0) AS rr
    FROM (FROM models, test_users) LEFT JOIN list_hits USING (model_name, user_id)
    GROUP BY ALL
),

-- Every score of the stored model for the test users.
model_scores AS (
    SELECT user_id, item_id, list_inner_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score
    FROM user_factors u, item_factors i
    WHERE user_id IN (SELECT user_id FROM interactions_test)
),
model_lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS pos, item_id, score
    FROM model_scores QUALIFY pos <= 100
),

-- Items by shared listeners.
catalogue AS (SELECT item_id, count(DISTINCT user_id) AS listeners FROM history WHERE item_id IS NOT NULL GROUP BY ALL),
neighbours AS (
    SELECT pair.item_id,
        row_number() OVER (
            PARTITION BY pair.item_id ORDER BY shared * shared / b.listeners DESC, neighbour_id
        )::INT AS pos,
        neighbour_id, shared AS shared_listeners, shared / sqrt(a.listeners * b.listeners) AS cosine
    FROM (
        SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS shared
        FROM history_pairs a JOIN history_pairs b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY ALL HAVING shared >= 3
    ) pair
    JOIN catalogue a ON a.item_id = pair.item_id
    JOIN catalogue b ON b.item_id = neighbour_id
    QUALIFY pos <= 20
)
