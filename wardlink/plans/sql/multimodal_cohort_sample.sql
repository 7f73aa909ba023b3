-- Rows, admissions and patients of the 15 tables that a debug build publishes.
-- reads: trial_admissions as admissions
-- reads: trial_diagnoses as diagnoses
-- reads: trial_notes as notes
-- uses: published_rows
SELECT
    output_name,
    count(hadm_id) AS row_count,
    count(DISTINCT hadm_id) AS admission_count,
    count(DISTINCT subject_id) AS patient_count
FROM (
    SELECT * FROM published_rows
    QUALIFY output_name <> 'cxr_reports'
         OR row_number() OVER (PARTITION BY output_name ORDER BY subject_id, hadm_id) <= 20
)
GROUP BY output_name
