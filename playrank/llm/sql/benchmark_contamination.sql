WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 13) AS size FROM split WHERE doc_id IS NULL AND len(words) > 0
), sized AS (
    SELECT doc_id, words, size FROM split, (SELECT DISTINCT size FROM items) WHERE doc_id IS NOT NULL
    UNION ALL BY NAME FROM items
), passages AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM sized
), hits AS (
    SELECT found.doc_id, item.item_id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.size)) AS place
    FROM passages found JOIN passages item ON found.passage = item.passage AND item.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
