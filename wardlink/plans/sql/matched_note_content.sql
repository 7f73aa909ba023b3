-- The linked notes under their stay's id.
-- uses: assigned_notes
SELECT subject_id, assigned_hadm_id AS hadm_id, note_id, note_type, charttime, storetime, text
FROM assigned_notes
WHERE linked_by IS NOT NULL
