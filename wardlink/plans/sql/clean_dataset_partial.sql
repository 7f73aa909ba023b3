-- The final labels from discharge notes and ECGs alone.
-- uses: disease_cohort, assigned_notes, rollup_ecg
SELECT
    subject_id, hadm_id, seq_num, icd_code, icd_version, long_title, cvd_coarse_category, cvd_fine_category,
    mortality_in_hospital, mortality_30d, readmission_30d_hosp, readmission_30d_icu,
    if(discharge_notes > 0, 1, 0) AS has_note,
    coalesce(discharge_notes, 0) AS note_count,
    0 AS has_cxr,
    coalesce(rollup_ecg.has_ecg, 0) AS has_ecg,
    coalesce(rollup_ecg.ecg_count, 0) AS ecg_count,
    0 AS has_echo
FROM disease_cohort
LEFT JOIN (
    SELECT assigned_hadm_id AS hadm_id, count(*) AS discharge_notes
    FROM assigned_notes
    WHERE note_file = 'discharge'
    GROUP BY assigned_hadm_id
) USING (hadm_id)
LEFT JOIN rollup_ecg USING (hadm_id)
WHERE discharge_notes > 0 OR rollup_ecg.has_ecg = 1
