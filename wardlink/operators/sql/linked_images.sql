-- Every image with every cohort stay that contains it, and its study's report and findings.
-- uses: timed_images, cohort_stays
SELECT image.*, stay.hadm_id, study.* EXCLUDE (subject_id, study_id)
FROM timed_images AS image
JOIN cohort_stays AS stay ON stay.subject_id = image.subject_id AND cxr_time BETWEEN admittime AND dischtime
LEFT JOIN cxr_studies AS study ON study.subject_id = image.subject_id AND study.study_id = image.study_id
