-- The cohort with its X-ray roll-up.
-- uses: disease_cohort, rollup_cxr
SELECT disease_cohort.*, coalesce(COLUMNS('^matched_.*'), []), coalesce(COLUMNS('^(has_.*|.*_count)$'), 0)
FROM disease_cohort
LEFT JOIN rollup_cxr USING (hadm_id)
