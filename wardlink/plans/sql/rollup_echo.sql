-- The echo lists of each stay that has studies.
-- uses: linked_echos
SELECT
    hadm_id,
    list_sort(list_distinct(list(study_id))) AS matched_echo_study_ids,
    list_sort(list_distinct(list(echo_time))) AS matched_echo_study_times,
    list_sort(list_distinct(list(note_id))) AS matched_echo_note_ids,
    list_sort(list_distinct(list(note_charttime))) AS matched_echo_note_charttimes,
    list_filter(
        list(dicom_filepath ORDER BY echo_time, study_id, dicom_filepath), lambda path: path IS NOT NULL
    ) AS matched_echo_dicom_paths,
    count(DISTINCT study_id) AS echo_study_count,
    count(dicom_filepath) AS echo_dicom_count,
    1 AS has_echo
FROM linked_echos
LEFT JOIN echo_records USING (study_id)
GROUP BY hadm_id
