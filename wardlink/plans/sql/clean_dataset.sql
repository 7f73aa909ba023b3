-- The final details table.
-- uses: disease_cohort, modality_counts, rollup_notes, rollup_cxr, rollup_ecg, rollup_echo
SELECT
    subject_id, hadm_id, seq_num, icd_code, icd_version, long_title, cvd_coarse_category, cvd_fine_category,
    mortality_in_hospital, mortality_30d, readmission_30d_hosp, readmission_30d_icu,
    modality_counts.* EXCLUDE (hadm_id),
    admittime, dischtime, dod, final_death_date, days_disch_to_death,
    next_hadm_id, next_admittime, days_to_next_admission, curr_stay_id, next_stay_id,
    coalesce(COLUMNS('^matched_.*'), [])
FROM disease_cohort
JOIN modality_counts USING (hadm_id)
LEFT JOIN rollup_notes USING (hadm_id)
LEFT JOIN rollup_cxr USING (hadm_id)
LEFT JOIN rollup_ecg USING (hadm_id)
LEFT JOIN rollup_echo USING (hadm_id)
