-- The diagnoses of the patients left in the admissions.
SELECT * FROM diagnoses WHERE subject_id IN (SELECT subject_id FROM admissions)
