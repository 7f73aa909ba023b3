-- Every link between an event and a cohort stay.
-- uses: assigned_notes, linked_images, linked_ecgs, linked_echos
SELECT
    'note' AS modality,
    subject_id,
    assigned_hadm_id AS hadm_id,
    note_id AS event_id,
    charttime AS event_time,
    linked_by
FROM assigned_notes
WHERE linked_by IS NOT NULL
UNION ALL SELECT 'cxr', subject_id, hadm_id, dicom_id, cxr_time, 'time' FROM linked_images
UNION ALL SELECT 'ecg', subject_id, hadm_id, study_id::VARCHAR, ecg_time, 'time' FROM linked_ecgs
UNION ALL SELECT 'echo', subject_id, hadm_id, study_id::VARCHAR, echo_time, 'time' FROM linked_echos
