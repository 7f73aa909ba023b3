-- Kaplan-Meier estimates of staying out of hospital.
-- uses: cohort_stays, admission_gaps
WITH endings AS (
    SELECT
        main_class,
        least(ceil(death_gap), ceil(readmission_gap), 365)::INTEGER AS end_day,
        ceil(readmission_gap) = end_day AS is_readmitted
    FROM admission_gaps
    JOIN (SELECT hadm_id, main_class FROM cohort_stays) USING (hadm_id)
    WHERE dischtime IS NOT NULL
      AND hospital_expire_flag IS DISTINCT FROM 1
      AND (death_gap IS NULL OR death_gap > 0)
      AND (readmission_gap IS NULL OR readmission_gap > 0)
)
SELECT *, product(1 - readmissions / at_risk) OVER (PARTITION BY main_class ORDER BY day_no) AS survival
FROM (
    SELECT
        main_class,
        end_day AS day_no,
        (SELECT count(*) FROM endings
         WHERE main_class = ended.main_class AND end_day >= ended.end_day) AS at_risk,
        count(*) AS readmissions
    FROM endings AS ended
    WHERE is_readmitted
    GROUP BY main_class, end_day
)
