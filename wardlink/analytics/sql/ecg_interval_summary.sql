-- Heart rate and intervals per cohort stay.
-- uses: linked_ecgs
SELECT
    hadm_id,
    count(*) AS ecg_studies,
    avg(60000 / rr_interval) AS mean_heart_rate,
    first(60000 / rr_interval ORDER BY ecg_time, study_id) FILTER (rr_interval IS NOT NULL) AS first_heart_rate,
    last(60000 / rr_interval ORDER BY ecg_time, study_id) FILTER (rr_interval IS NOT NULL) AS last_heart_rate,
    avg(qrs_onset - p_onset) FILTER (qrs_onset > p_onset) AS mean_pr_ms,
    avg(qrs_end - qrs_onset) FILTER (qrs_end > qrs_onset) AS mean_qrs_ms,
    max((t_end - qrs_onset) / sqrt(rr_interval / 1000)) FILTER (t_end > qrs_onset) AS max_qtc_ms
FROM (
    SELECT DISTINCT
        hadm_id,
        study_id,
        ecg_time,
        if(rr_interval BETWEEN 1 AND 5000, rr_interval, NULL) AS rr_interval,
        if(p_onset BETWEEN 1 AND 5000, p_onset, NULL) AS p_onset,
        if(qrs_onset BETWEEN 1 AND 5000, qrs_onset, NULL) AS qrs_onset,
        if(qrs_end BETWEEN 1 AND 5000, qrs_end, NULL) AS qrs_end,
        if(t_end BETWEEN 1 AND 5000, t_end, NULL) AS t_end
    FROM linked_ecgs
)
GROUP BY hadm_id
