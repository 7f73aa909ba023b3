-- Each admission's successor and the days between them.
-- uses: admission_gaps
SELECT hadm_id, subject_id, next_hadm_id, next_admittime, readmission_gap FROM admission_gaps
