-- Outcomes of the stays of each class.
-- uses: cohort_stays, admission_outcomes
SELECT
    tier,
    class_code,
    count(*) AS stay_count,
    count(DISTINCT subject_id) AS patient_count,
    count(*) FILTER (mortality_in_hospital = 1) AS deaths_in_hospital,
    count(*) FILTER (mortality_30d = 1) AS deaths_30d,
    count(*) FILTER (readmission_30d_hosp = 1) AS readmissions_30d,
    count(*) FILTER (readmission_30d_icu = 1) AS icu_readmissions_30d,
    count(*) FILTER (mortality_30d = 1 OR readmission_30d_hosp = 1) AS either_30d,
    either_30d / stay_count AS either_30d_rate
FROM (
    SELECT hadm_id, 'coarse' AS tier, unnest(coarse_classes) AS class_code FROM cohort_stays
    UNION ALL SELECT hadm_id, 'fine', unnest(fine_classes) FROM cohort_stays
)
JOIN admission_outcomes USING (hadm_id)
GROUP BY tier, class_code
