-- The first 700,000 rows of each note file.
SELECT * FROM notes
QUALIFY row_number() OVER (PARTITION BY note_file ORDER BY subject_id, note_id, charttime, hadm_id) <= 700000
