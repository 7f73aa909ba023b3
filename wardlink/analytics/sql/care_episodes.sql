-- Overlapping stays merged. An episode starts with a stay that no earlier one reaches.
WITH stays AS (SELECT * FROM admissions WHERE admittime <= dischtime),
starts AS (
    SELECT DISTINCT subject_id, admittime AS episode_start
    FROM stays
    WHERE NOT EXISTS (
        SELECT 1 FROM stays AS earlier
        WHERE earlier.subject_id = stays.subject_id
          AND earlier.admittime < stays.admittime AND earlier.dischtime >= stays.admittime
    )
)
SELECT
    first(hadm_id ORDER BY admittime, hadm_id) AS first_hadm_id,
    stays.subject_id,
    episode_start,
    max(dischtime) AS episode_end,
    count(*) AS stay_count,
    list(hadm_id ORDER BY admittime, hadm_id) AS hadm_ids
FROM stays
ASOF JOIN starts ON starts.subject_id = stays.subject_id AND admittime >= episode_start
GROUP BY stays.subject_id, episode_start
