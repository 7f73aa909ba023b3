-- Rows, admissions and patients of the 15 tables that a full build publishes.
-- uses: published_rows
SELECT
    output_name,
    count(hadm_id) AS row_count,
    count(DISTINCT hadm_id) AS admission_count,
    count(DISTINCT subject_id) AS patient_count
FROM published_rows
GROUP BY output_name
