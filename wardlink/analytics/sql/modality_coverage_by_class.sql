-- Coverage and median delay per coarse class and modality.
-- uses: cohort_stays, link_events
SELECT
    cvd_coarse_category,
    modality,
    count(*) AS stay_count,
    count(links) AS covered_stays,
    covered_stays / stay_count AS coverage,
    median((epoch_us(first_time) - epoch_us(admittime)) / 3600e6) AS median_hours_to_first
FROM (
    SELECT *, unnest(['note', 'cxr', 'ecg', 'echo']) AS modality
    FROM (SELECT hadm_id, admittime, unnest(coarse_classes) AS cvd_coarse_category FROM cohort_stays)
)
LEFT JOIN (
    SELECT hadm_id, modality, count(*) AS links, min(event_time) FILTER (linked_by = 'time') AS first_time
    FROM link_events
    GROUP BY hadm_id, modality
) USING (hadm_id, modality)
GROUP BY cvd_coarse_category, modality
