-- What linking does to the admission id that a note came with.
-- uses: assigned_notes
SELECT
    note_file,
    CASE WHEN linked_by = 'time' AND hadm_id = assigned_hadm_id THEN 'confirmed'
         WHEN linked_by = 'time' AND hadm_id IS NULL THEN 'filled'
         WHEN linked_by = 'time' THEN 'overwritten'
         WHEN linked_by = 'key' THEN 'fallback'
         ELSE 'dropped'
    END AS assignment,
    count(*) AS note_rows,
    count(DISTINCT subject_id) AS patient_count,
    count(*) / sum(count(*)) OVER (PARTITION BY note_file) AS share
FROM assigned_notes
GROUP BY note_file, assignment
