-- Matches per modality as the stay window is widened.
-- uses: cohort_stays, event_times
WITH margins AS (SELECT unnest([0, 6, 24, 72]) AS margin_hours),
pairs AS (
    SELECT modality, margin_hours, event_no, hadm_id, count(*) OVER (PARTITION BY margin_hours, event_no) AS stays
    FROM (SELECT *, row_number() OVER () AS event_no FROM event_times)
    JOIN cohort_stays USING (subject_id)
    JOIN margins
      ON event_time BETWEEN admittime - to_hours(margin_hours) AND dischtime + to_hours(margin_hours)
    WHERE admittime <= dischtime
)
SELECT
    modality,
    margin_hours,
    count(DISTINCT event_no) AS matched_events,
    count(DISTINCT event_no) FILTER (stays > 1) AS ambiguous_events,
    count(DISTINCT hadm_id) AS covered_stays
FROM (SELECT unnest(['note', 'cxr', 'ecg', 'echo']) AS modality, margin_hours FROM margins)
LEFT JOIN pairs USING (modality, margin_hours)
GROUP BY modality, margin_hours
