-- The cohort with its note roll-up.
-- uses: disease_cohort, rollup_notes
SELECT disease_cohort.*, coalesce(COLUMNS('^matched_.*'), []), coalesce(COLUMNS('^(has_.*|.*_count)$'), 0)
FROM disease_cohort
LEFT JOIN rollup_notes USING (hadm_id)
