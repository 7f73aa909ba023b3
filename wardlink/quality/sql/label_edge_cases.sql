-- The admissions whose labels rest on an edge of the rules.
-- uses: admission_outcomes
SELECT hadm_id, subject_id, 'death_on_discharge_day' AS edge_case
FROM admission_outcomes
WHERE mortality_in_hospital IS DISTINCT FROM 1 AND mortality_30d = 0 AND dod::DATE = dischtime::DATE
  AND hadm_id IN (SELECT hadm_id FROM admissions WHERE deathtime IS NULL)
UNION ALL
SELECT hadm_id, subject_id, 'both_death_labels'
FROM admission_outcomes
WHERE mortality_in_hospital = 1 AND mortality_30d = 1
UNION ALL
SELECT hadm_id, subject_id, 'readmitted_after_death'
FROM admission_outcomes
WHERE mortality_in_hospital = 1 AND readmission_30d_hosp = 1
UNION ALL
SELECT hadm_id, subject_id, 'readmission_hidden'
FROM admission_outcomes AS stay
WHERE readmission_30d_hosp = 0 AND (admittime IS NULL OR admittime <= dischtime) AND EXISTS (
    SELECT 1 FROM admissions AS later
    WHERE later.subject_id = stay.subject_id
      AND later.admittime > stay.dischtime AND later.admittime <= stay.dischtime + INTERVAL 30 DAY
)
UNION ALL
SELECT hadm_id, subject_id, 'just_past_horizon'
FROM admission_outcomes
WHERE readmission_30d_hosp = 0 AND days_to_next_admission = 30
UNION ALL
SELECT hadm_id, subject_id, 'death_just_past_horizon'
FROM admission_outcomes
WHERE mortality_30d = 0 AND days_disch_to_death = 30
