-- uses: document_words
SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM document_words
