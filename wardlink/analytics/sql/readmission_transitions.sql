-- 30-day readmissions by the main class before and after.
-- uses: cohort_stays, admission_gaps
SELECT
    stay.main_class AS from_class,
    coalesce(later.main_class, 'none') AS to_class,
    count(*) AS readmissions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS share,
    avg(readmission_gap) AS mean_gap_days
FROM cohort_stays AS stay
JOIN admission_gaps USING (hadm_id)
LEFT JOIN cohort_stays AS later ON later.hadm_id = next_hadm_id
WHERE readmission_gap > 0 AND readmission_gap <= 30
GROUP BY from_class, to_class
