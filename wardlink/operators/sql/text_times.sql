-- Every text time in the sources that names a real moment in exactly the expected shape.
SELECT written, try_strptime(written, '%Y-%m-%d %H:%M:%S') AS moment
FROM (
    SELECT ecg_time AS written FROM ecg_measurements
    UNION SELECT unnest(note_links).charttime FROM ecg_measurements
    UNION SELECT study_datetime FROM echo_studies
    UNION SELECT note_charttime FROM echo_studies
    UNION SELECT storetime FROM notes
)
WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND written NOT LIKE '0000%'
