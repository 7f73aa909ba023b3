-- Outcomes per main class at four horizons.
-- uses: cohort_stays, admission_gaps
SELECT
    main_class,
    horizon_days,
    count(*) AS stay_count,
    count(*) FILTER (death_gap > 0 AND death_gap <= horizon_days) AS deaths,
    count(*) FILTER (readmission_gap > 0 AND readmission_gap <= horizon_days) AS readmissions,
    count(*) FILTER (
        readmission_gap > 0 AND readmission_gap <= horizon_days
        AND next_hadm_id IN (SELECT hadm_id FROM icustays)
    ) AS icu_readmissions
FROM (SELECT hadm_id, main_class, unnest([7, 30, 90, 365]) AS horizon_days FROM cohort_stays)
JOIN admission_gaps USING (hadm_id)
GROUP BY main_class, horizon_days
