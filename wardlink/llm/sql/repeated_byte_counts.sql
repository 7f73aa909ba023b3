-- Per document, the bytes and maximal runs covered by a 200-byte string that starts at more than one place.
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
windows AS (
    SELECT doc_id, unnest(
        [{'start': i, 'digest': md5_number(bytes[i + 1:i + 200])} FOR i IN range(octet_length(bytes) - 199)],
        recursive := true
    )
    FROM texts
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1),
steps AS (SELECT doc_id, start - lag(start, 1, -201) OVER (PARTITION BY doc_id ORDER BY start) AS step FROM repeated),
covered AS (SELECT doc_id, sum(least(step, 200)) AS removed, count_if(step > 200) AS spans FROM steps GROUP BY doc_id)
SELECT doc_id, octet_length(bytes) AS n_bytes,
       coalesce(removed, 0)::BIGINT AS n_removed, coalesce(spans, 0)::BIGINT AS n_spans
FROM texts LEFT JOIN covered USING (doc_id)
