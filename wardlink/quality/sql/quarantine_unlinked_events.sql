-- The events that link to no stay, with the reason.
-- uses: cohort_stays, assigned_notes, event_times
SELECT
    *,
    CASE WHEN subject_id NOT IN (SELECT subject_id FROM cohort_stays) THEN 'not_in_cohort'
         WHEN event_time IS NULL THEN 'no_time'
         WHEN subject_id NOT IN (SELECT subject_id FROM cohort_stays WHERE admittime <= dischtime)
             THEN 'no_usable_stay'
         ELSE 'outside_stays'
    END AS reason
FROM (
    SELECT * FROM event_times
    WHERE modality <> 'note' AND NOT EXISTS (
        SELECT 1 FROM cohort_stays AS stay
        WHERE stay.subject_id = event_times.subject_id AND event_time BETWEEN admittime AND dischtime
    )
    UNION ALL SELECT 'note', subject_id, note_id, charttime FROM assigned_notes WHERE linked_by IS NULL
)
