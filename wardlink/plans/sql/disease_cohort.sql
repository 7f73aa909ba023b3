-- The labelled diagnoses that have a coarse class.
-- uses: outcome_labels, classify_codes
SELECT outcome_labels.*, cvd_coarse_category, cvd_fine_category
FROM outcome_labels
JOIN classify_codes USING (icd_code, icd_version)
WHERE cvd_coarse_category IS NOT NULL
