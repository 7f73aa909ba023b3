-- The note lists of each stay that has notes.
-- uses: matched_note_content
SELECT
    hadm_id,
    list(note_id ORDER BY charttime NULLS LAST, note_id NULLS LAST) AS matched_note_ids,
    list_sort(list_distinct(list(note_type))) AS matched_note_types,
    list(charttime ORDER BY charttime NULLS LAST, note_id NULLS LAST) AS matched_note_times,
    count(*) AS note_count,
    1 AS has_note
FROM matched_note_content
GROUP BY hadm_id
