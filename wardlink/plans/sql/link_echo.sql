-- The cohort with its echo roll-up.
-- uses: disease_cohort, rollup_echo
SELECT disease_cohort.*, coalesce(COLUMNS('^matched_.*'), []), coalesce(COLUMNS('^(has_.*|.*_count)$'), 0)
FROM disease_cohort
LEFT JOIN rollup_echo USING (hadm_id)
