-- Every patient's entries, numbered in time order.
-- uses: event_times
SELECT
    subject_id,
    row_number() OVER chart AS entry_no,
    entry_kind,
    entry_id,
    entry_time,
    (epoch_us(entry_time) - epoch_us(lag(entry_time) OVER chart)) / 3600e6 AS hours_since_previous
FROM (
    SELECT subject_id, 'admit' AS entry_kind, hadm_id::VARCHAR AS entry_id, admittime AS entry_time
    FROM admissions
    UNION ALL SELECT subject_id, 'discharge', hadm_id::VARCHAR, dischtime FROM admissions
    UNION ALL SELECT subject_id, 'icu', stay_id::VARCHAR, intime FROM icustays
    UNION ALL SELECT subject_id, modality, event_id, event_time FROM event_times
)
WINDOW chart AS (PARTITION BY subject_id ORDER BY entry_time NULLS LAST, entry_kind, entry_id NULLS LAST)
