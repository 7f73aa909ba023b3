-- uses: document_words
-- The counts behind the base quality rules, and whether a document fails them.
WITH runs AS (
    SELECT doc_id, unnest([{'start': i, 'run': words[i + 1:i + 3]} FOR i IN range(len(words) - 2)], max_depth := 2)
    FROM document_words
),
repeated AS (SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
