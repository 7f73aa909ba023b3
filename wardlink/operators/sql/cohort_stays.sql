-- The admissions that have a cohort diagnosis under the same patient, with their classes.
-- uses: classified_cohort
SELECT *
FROM admissions
JOIN (
    SELECT
        subject_id,
        hadm_id,
        count(*) AS cohort_rows,
        list_sort(list_distinct(list(cvd_coarse_category))) AS coarse_classes,
        list_sort(list_distinct(list(cvd_fine_category))) AS fine_classes,
        first(cvd_coarse_category ORDER BY seq_num, cvd_coarse_category) AS main_class
    FROM classified_cohort
    GROUP BY subject_id, hadm_id
) USING (subject_id, hadm_id)
