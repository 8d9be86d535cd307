SELECT item_id, list_sort(list(DISTINCT recording_msid)) AS msids, count(*) AS listens,
    count(DISTINCT user_id) AS listeners, max(own_listeners) AS best_single_listeners
FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY recording_msid) AS own_listeners FROM history)
GROUP BY item_id HAVING count(DISTINCT recording_msid) > 1
