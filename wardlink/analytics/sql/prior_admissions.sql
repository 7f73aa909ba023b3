-- Each cohort stay's earlier hospital use.
-- uses: cohort_stays
SELECT
    stay.hadm_id,
    stay.subject_id,
    count(earlier.hadm_id) AS prior_count,
    count(*) FILTER (earlier.admittime >= stay.admittime - INTERVAL 365 DAY) AS prior_365d,
    count(*) FILTER (
        earlier.admittime >= stay.admittime - INTERVAL 365 DAY
        AND earlier.hadm_id IN (SELECT hadm_id FROM icustays)
    ) AS prior_icu_365d,
    (epoch_us(stay.admittime) - epoch_us(max(earlier.dischtime) FILTER (earlier.dischtime <= stay.admittime)))
        / 86400e6 AS days_since_discharge
FROM cohort_stays AS stay
LEFT JOIN admissions AS earlier ON earlier.subject_id = stay.subject_id AND earlier.admittime < stay.admittime
GROUP BY stay.hadm_id, stay.subject_id, stay.admittime
