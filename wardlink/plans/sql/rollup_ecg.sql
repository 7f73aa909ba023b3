-- The ECG lists of each stay that has ECGs.
-- uses: linked_ecg_notes
SELECT
    hadm_id,
    list_sort(list_distinct(list(study_id))) AS matched_ecg_study_ids,
    list_filter(
        list(COLUMNS('^(cart_ids|times|waveform_paths)$') ORDER BY times, study_id),
        lambda value: value IS NOT NULL
    ) AS 'matched_ecg_\0',
    list_sort(list_distinct(list(note_id))) AS matched_ecg_note_ids,
    list_sort(list_distinct(list(charttime))) AS matched_ecg_note_charttimes,
    list_filter(
        list(COLUMNS('^(bandwidth|filtering|rr_interval|.*_onset|.*_end)$') ORDER BY times, study_id),
        lambda value: value IS NOT NULL
    ) AS 'matched_ecg_\0s',
    list_filter(
        list(COLUMNS('^.*_axis$') ORDER BY times, study_id), lambda value: value IS NOT NULL
    ) AS 'matched_ecg_\0',
    list_filter(
        list(COLUMNS('^report_\d+$') ORDER BY times, study_id), lambda value: value IS NOT NULL
    ) AS 'matched_ecg_\0',
    count(cart_ids) AS ecg_count,
    1 AS has_ecg
FROM (
    SELECT * RENAME (cart_id AS cart_ids, ecg_time AS times, waveform_path AS waveform_paths)
    FROM linked_ecg_notes
)
GROUP BY hadm_id
