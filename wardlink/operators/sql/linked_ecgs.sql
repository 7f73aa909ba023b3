-- Every ECG with every cohort stay that contains it.
-- uses: timed_ecgs, cohort_stays
SELECT ecg.*, hadm_id, admittime, main_class
FROM timed_ecgs AS ecg
JOIN cohort_stays AS stay ON stay.subject_id = ecg.subject_id AND ecg_time BETWEEN admittime AND dischtime
