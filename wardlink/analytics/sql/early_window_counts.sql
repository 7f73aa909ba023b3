-- The distinct events of each stay's first 24 hours.
-- uses: cohort_stays, link_events
SELECT
    stay.hadm_id,
    stay.subject_id,
    count(DISTINCT event_id) FILTER (modality = 'note') AS early_notes,
    count(DISTINCT event_id) FILTER (modality = 'cxr') AS early_images,
    count(DISTINCT event_id) FILTER (modality = 'ecg') AS early_ecgs,
    count(DISTINCT event_id) FILTER (modality = 'echo') AS early_echos,
    (count(DISTINCT modality) FILTER (event_id IS NOT NULL))::INTEGER AS early_modalities
FROM cohort_stays AS stay
LEFT JOIN link_events AS link
  ON link.hadm_id = stay.hadm_id AND linked_by = 'time' AND event_time <= admittime + INTERVAL 24 HOUR
GROUP BY stay.hadm_id, stay.subject_id
