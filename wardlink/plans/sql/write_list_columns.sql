-- The main note and ECG lists of every cohort stay.
-- uses: cohort_stays, rollup_notes, rollup_ecg
SELECT hadm_id, coalesce(COLUMNS('^matched_(note_ids|note_times|ecg_study_ids|ecg_filterings|ecg_report_0)$'), [])
FROM cohort_stays
LEFT JOIN rollup_notes USING (hadm_id)
LEFT JOIN rollup_ecg USING (hadm_id)
