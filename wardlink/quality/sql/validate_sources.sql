-- Failing rows per table and check.
SELECT
    'admissions' AS table_name,
    'bad_window' AS check_name,
    count(*) AS checked_rows,
    count(*) FILTER (admittime IS NULL OR dischtime IS NULL OR dischtime < admittime) AS bad_rows
FROM admissions
UNION ALL
SELECT 'admissions', 'no_patient', count(*), count(*) FILTER (subject_id NOT IN (SELECT subject_id FROM patients))
FROM admissions
UNION ALL
SELECT 'admissions', 'after_death', count(*), count(*) FILTER (dod::DATE < admittime::DATE)
FROM admissions LEFT JOIN patients USING (subject_id)
UNION ALL
SELECT 'admissions', 'flag_conflict', count(*),
       count(*) FILTER (coalesce(hospital_expire_flag = 1, false) <> (deathtime IS NOT NULL))
FROM admissions
UNION ALL
SELECT 'icustays', 'no_admission', count(*), count(*) - count(admissions.hadm_id)
FROM icustays LEFT JOIN admissions USING (subject_id, hadm_id)
UNION ALL
SELECT 'diagnoses', 'no_admission', count(*), count(*) - count(admissions.hadm_id)
FROM diagnoses LEFT JOIN admissions USING (subject_id, hadm_id)
UNION ALL
SELECT 'diagnoses', 'no_title', count(*), count(*) - count(icd_titles.icd_code)
FROM diagnoses LEFT JOIN icd_titles USING (icd_code, icd_version)
UNION ALL
SELECT 'diagnoses', 'repeated_key', count(*), count(*) FILTER (copy_no > 1)
FROM (SELECT row_number() OVER (PARTITION BY hadm_id, seq_num) AS copy_no FROM diagnoses)
UNION ALL
SELECT 'notes', 'repeated_key', count(*), count(*) FILTER (copy_no > 1 AND note_id IS NOT NULL)
FROM (SELECT note_id, row_number() OVER (PARTITION BY note_id) AS copy_no FROM notes)
UNION ALL
SELECT 'cxr_images', 'no_study', count(*), count(*) - count(cxr_studies.study_id)
FROM cxr_images LEFT JOIN cxr_studies USING (subject_id, study_id)
UNION ALL
SELECT 'echo_records', 'no_study', count(*), count(*) - count(echo_studies.study_id)
FROM echo_records LEFT JOIN echo_studies USING (subject_id, study_id)
