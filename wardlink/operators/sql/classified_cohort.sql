-- The diagnoses that have a coarse class, with both classes.
-- uses: classify_codes
SELECT diagnoses.*, cvd_coarse_category, cvd_fine_category
FROM diagnoses
JOIN classify_codes USING (icd_code, icd_version)
WHERE cvd_coarse_category IS NOT NULL
