-- Every file that a linked study names.
-- uses: linked_images, linked_ecgs, linked_echos
SELECT file_kind, file_path, count(DISTINCT hadm_id) AS stay_count, min(hadm_id) AS first_hadm_id
FROM (
    SELECT 'cxr_image' AS file_kind, image_path AS file_path, hadm_id FROM linked_images
    UNION ALL SELECT 'cxr_report', report_path, hadm_id FROM linked_images
    UNION ALL SELECT 'ecg_waveform', waveform_path, hadm_id FROM linked_ecgs
    UNION ALL SELECT 'echo_dicom', dicom_filepath, hadm_id FROM linked_echos JOIN echo_records USING (study_id)
)
WHERE file_path <> ''
GROUP BY file_kind, file_path
