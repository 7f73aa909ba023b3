-- Stays and outcomes for each combination of modalities.
-- uses: cohort_stays, admission_outcomes, modality_counts
SELECT
    has_note, has_cxr, has_ecg, has_echo,
    count(hadm_id) AS stay_count,
    count(DISTINCT subject_id) AS patient_count,
    avg(mortality_30d) AS mortality_30d_rate,
    avg(readmission_30d_hosp) AS readmission_30d_rate
FROM (
    SELECT
        (bits & 1)::INTEGER AS has_note,
        ((bits >> 1) & 1)::INTEGER AS has_cxr,
        ((bits >> 2) & 1)::INTEGER AS has_ecg,
        (bits >> 3)::INTEGER AS has_echo
    FROM range(16) AS combinations(bits)
)
LEFT JOIN (
    SELECT hadm_id, subject_id, mortality_30d, readmission_30d_hosp, coalesce(COLUMNS('^has_.*'), 0)
    FROM cohort_stays
    JOIN admission_outcomes USING (subject_id, hadm_id)
    LEFT JOIN modality_counts USING (hadm_id)
) USING (has_note, has_cxr, has_ecg, has_echo)
GROUP BY has_note, has_cxr, has_ecg, has_echo
