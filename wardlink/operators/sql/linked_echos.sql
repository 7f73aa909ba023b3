-- Every echo study with every cohort stay that contains it.
-- uses: timed_echos, cohort_stays
SELECT echo.*, hadm_id
FROM timed_echos AS echo
JOIN cohort_stays AS stay ON stay.subject_id = echo.subject_id AND echo_time BETWEEN admittime AND dischtime
