-- uses: document_words, placed_words
WITH phrases(label, phrase) AS (
    VALUES ('mit', 'under the mit license '), ('apache-2', 'apache license version 2 '),
           ('cc-by-nc', 'cc by nc ')),
onward AS (
    SELECT doc, place, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) || ' ' AS ahead
    FROM placed_words),
found AS (SELECT doc, place, label FROM onward JOIN phrases ON starts_with(ahead, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM document_words LEFT JOIN found USING (doc)
GROUP BY doc, doc_id, n_words
