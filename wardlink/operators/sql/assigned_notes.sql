-- Every note with the stay it links to, if any, and how that was found.
-- uses: cohort_stays
SELECT
    * EXCLUDE (by_time, by_key),
    coalesce(by_time, by_key) AS assigned_hadm_id,
    CASE WHEN by_time IS NOT NULL THEN 'time' WHEN by_key IS NOT NULL THEN 'key' END AS linked_by
FROM (
    SELECT
        notes.*,
        (SELECT first(stay.hadm_id ORDER BY admittime, stay.hadm_id)
         FROM cohort_stays AS stay
         WHERE stay.subject_id = notes.subject_id AND charttime BETWEEN admittime AND dischtime) AS by_time,
        (SELECT stay.hadm_id
         FROM cohort_stays AS stay
         WHERE stay.subject_id = notes.subject_id AND stay.hadm_id = notes.hadm_id
           AND admittime IS NOT NULL AND dischtime IS NOT NULL) AS by_key
    FROM notes
)
