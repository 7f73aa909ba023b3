-- The rows of the four modalities as one table of timed events.
-- uses: timed_images, timed_ecgs, timed_echos
SELECT 'note' AS modality, subject_id, note_id AS event_id, charttime AS event_time FROM notes
UNION ALL SELECT 'cxr', subject_id, dicom_id, cxr_time FROM timed_images
UNION ALL SELECT 'ecg', subject_id, study_id::VARCHAR, ecg_time FROM timed_ecgs
UNION ALL SELECT 'echo', subject_id, study_id::VARCHAR, echo_time FROM timed_echos
