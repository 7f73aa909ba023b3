-- uses: document_words
-- The words of each document, and of its whole source.
SELECT doc_id, len(words) AS size, (sum(len(words)) OVER (PARTITION BY source))::BIGINT AS source_size
FROM document_words
