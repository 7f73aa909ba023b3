-- What an extract of the 100 lowest admitted patients keeps of each table.
SELECT
    table_name,
    count(subject_id) AS source_rows,
    count(kept_id) AS kept_rows,
    count(DISTINCT kept_id) AS kept_patients,
    max(kept_id) AS max_subject_id
FROM (
    SELECT 'patients' AS table_name, subject_id FROM patients
    UNION ALL SELECT 'admissions', subject_id FROM admissions
    UNION ALL SELECT 'icustays', subject_id FROM icustays
    UNION ALL SELECT 'diagnoses', subject_id FROM diagnoses
    UNION ALL SELECT 'notes', subject_id FROM notes
    UNION ALL SELECT 'cxr_images', subject_id FROM cxr_images
    UNION ALL SELECT 'cxr_studies', subject_id FROM cxr_studies
    UNION ALL SELECT 'ecg_measurements', subject_id FROM ecg_measurements
    UNION ALL SELECT 'echo_studies', subject_id FROM echo_studies
    UNION ALL SELECT 'echo_records', subject_id FROM echo_records
    UNION ALL SELECT unnest([
        'patients', 'admissions', 'icustays', 'diagnoses', 'notes', 'cxr_images', 'cxr_studies',
        'ecg_measurements', 'echo_studies', 'echo_records'
    ]), NULL
)
LEFT JOIN (SELECT DISTINCT subject_id AS kept_id FROM admissions ORDER BY kept_id LIMIT 100)
  ON kept_id = subject_id
GROUP BY table_name
UNION ALL SELECT 'icd_titles', count(*), count(*), NULL, NULL FROM icd_titles
UNION ALL SELECT 'disease_classes', count(*), count(*), NULL, NULL FROM disease_classes
