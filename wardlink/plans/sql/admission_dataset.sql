-- The final labels once per stay.
-- uses: cohort_stays, admission_outcomes, modality_counts
SELECT
    hadm_id, subject_id, main_class, coarse_classes, fine_classes,
    mortality_in_hospital, mortality_30d, readmission_30d_hosp, readmission_30d_icu,
    modality_counts.* EXCLUDE (hadm_id)
FROM cohort_stays
JOIN admission_outcomes USING (subject_id, hadm_id)
JOIN modality_counts USING (hadm_id)
