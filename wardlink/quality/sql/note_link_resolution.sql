-- Whether the notes that linked ECGs and echos name exist, and where they link.
-- uses: assigned_notes, linked_ecg_notes, linked_echos
SELECT modality, link_status, count(*) AS reference_count, count(DISTINCT study_id) AS study_count
FROM (
    SELECT
        *,
        CASE WHEN note_id IS NULL THEN 'no_id'
             WHEN NOT EXISTS (SELECT 1 FROM notes WHERE note_id = mention.note_id) THEN 'unknown_note'
             WHEN NOT EXISTS (
                 SELECT 1 FROM assigned_notes WHERE note_id = mention.note_id AND linked_by IS NOT NULL
             ) THEN 'unlinked_note'
             WHEN EXISTS (
                 SELECT 1 FROM assigned_notes
                 WHERE note_id = mention.note_id AND assigned_hadm_id = mention.hadm_id
             ) THEN 'same_stay'
             ELSE 'other_stay'
        END AS link_status
    FROM (
        SELECT 'ecg' AS modality, hadm_id, study_id, note_id FROM linked_ecg_notes
        UNION ALL SELECT 'echo', hadm_id, study_id, note_id FROM linked_echos
    ) AS mention
)
GROUP BY modality, link_status
