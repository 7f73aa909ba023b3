-- The share of cohort admissions that have a link.
-- uses: classified_cohort, link_events
SELECT
    count(DISTINCT hadm_id) AS cohort_admissions,
    count(DISTINCT hadm_id) FILTER (hadm_id IN (SELECT hadm_id FROM link_events)) AS clean_admissions,
    clean_admissions / nullif(cohort_admissions, 0) AS retention
FROM classified_cohort
