-- The final labels table.
-- uses: disease_cohort, modality_counts
SELECT
    subject_id, hadm_id, seq_num, icd_code, icd_version, long_title, cvd_coarse_category, cvd_fine_category,
    mortality_in_hospital, mortality_30d, readmission_30d_hosp, readmission_30d_icu,
    modality_counts.* EXCLUDE (hadm_id)
FROM disease_cohort
JOIN modality_counts USING (hadm_id)
