-- Every diagnosis with its title and its admission's labels.
-- uses: admission_outcomes
SELECT diagnoses.*, long_title, admission_outcomes.* EXCLUDE (subject_id, hadm_id)
FROM diagnoses
LEFT JOIN icd_titles USING (icd_code, icd_version)
LEFT JOIN admission_outcomes USING (subject_id, hadm_id)
