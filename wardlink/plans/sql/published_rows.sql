-- The ids in every row of every published table, plus one row without ids per table.
-- uses: classified_cohort, multimodal_cohort, matched_note_content, matched_cxr_reports
-- uses: linked_images, linked_ecg_notes, matched_echo_details
SELECT unnest(names) AS output_name, subject_id, hadm_id
FROM (
    SELECT ['labels', 'labels_details'] AS names, subject_id, hadm_id FROM diagnoses
    UNION ALL SELECT ['cohort', 'with_note', 'with_cxr', 'with_ecg', 'with_all'], subject_id, hadm_id
        FROM classified_cohort
    UNION ALL SELECT ['note_content'], subject_id, hadm_id FROM matched_note_content
    UNION ALL SELECT ['cxr_reports'], subject_id, hadm_id FROM matched_cxr_reports
    UNION ALL SELECT ['cxr_metadata'], subject_id, hadm_id FROM linked_images
    UNION ALL SELECT ['ecg_measurements', 'ecg_details'], subject_id, hadm_id FROM linked_ecg_notes
    UNION ALL SELECT ['echo_details'], subject_id, hadm_id FROM matched_echo_details
    UNION ALL SELECT ['clean_labels', 'clean_details'], subject_id, hadm_id FROM multimodal_cohort
    UNION ALL SELECT [
        'labels', 'labels_details', 'cohort', 'with_note', 'with_cxr', 'with_ecg', 'with_all', 'note_content',
        'cxr_reports', 'cxr_metadata', 'ecg_measurements', 'ecg_details', 'echo_details', 'clean_labels',
        'clean_details'
    ], NULL, NULL
)
