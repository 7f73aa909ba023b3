-- Rows, admissions and patients after each step.
-- uses: classified_cohort, link_events
SELECT
    1 AS stage_no,
    'admissions' AS stage,
    count(*) AS row_count,
    count(DISTINCT hadm_id) AS admission_count,
    count(DISTINCT subject_id) AS patient_count
FROM admissions
UNION ALL
SELECT 2, 'diagnoses', count(*), count(DISTINCT hadm_id), count(DISTINCT subject_id) FROM diagnoses
UNION ALL
SELECT 3, 'cohort', count(*), count(DISTINCT hadm_id), count(DISTINCT subject_id) FROM classified_cohort
UNION ALL
SELECT 4, 'clean', count(*), count(DISTINCT hadm_id), count(DISTINCT subject_id) FROM classified_cohort
WHERE hadm_id IN (SELECT hadm_id FROM link_events)
