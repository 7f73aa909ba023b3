-- The cohort's stays with their windows and classes.
-- uses: cohort_stays
SELECT hadm_id, subject_id, admittime, dischtime, cohort_rows, coarse_classes, main_class FROM cohort_stays
