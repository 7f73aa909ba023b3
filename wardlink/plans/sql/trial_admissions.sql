-- The admissions of the 100 lowest admitted patients.
SELECT * FROM admissions
WHERE subject_id IN (SELECT DISTINCT subject_id FROM admissions ORDER BY subject_id LIMIT 100)
