-- The cohort with its ECG roll-up.
-- uses: disease_cohort, rollup_ecg
SELECT disease_cohort.*, coalesce(COLUMNS('^matched_.*'), []), coalesce(COLUMNS('^(has_.*|.*_count)$'), 0)
FROM disease_cohort
LEFT JOIN rollup_ecg USING (hadm_id)
