-- uses: document_words, placed_words
WITH items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark),
windows AS (
    SELECT item_id, words[start] AS word, least(len(words), 13) AS size,
           array_to_string(words[start:start + 12], ' ') || ' ' AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start
          FROM items WHERE len(words) > 0)),
onward AS (
    SELECT doc, place, word, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) || ' ' AS ahead
    FROM placed_words),
hit AS (
    SELECT doc, item_id, unnest(range(place, place + size)) AS place
    FROM onward JOIN windows USING (word) WHERE starts_with(ahead, phrase)),
counted AS (
    SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM document_words LEFT JOIN hit USING (doc)
    GROUP BY doc, doc_id, n_words)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
