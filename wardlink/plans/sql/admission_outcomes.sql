-- Every admission with its labels and time anchors.
-- uses: admission_gaps, first_icu_stay
SELECT
    gaps.hadm_id,
    subject_id,
    hospital_expire_flag AS mortality_in_hospital,
    if(death_gap > 0 AND death_gap <= 30, 1, 0) AS mortality_30d,
    if(readmission_gap > 0 AND readmission_gap <= 30, 1, 0) AS readmission_30d_hosp,
    if(readmission_30d_hosp = 1 AND later.stay_id IS NOT NULL, 1, 0) AS readmission_30d_icu,
    admittime,
    dischtime,
    dod,
    final_death_date,
    round_even(death_gap, 0)::BIGINT AS days_disch_to_death,
    own.stay_id AS curr_stay_id,
    next_hadm_id,
    next_admittime,
    round_even(readmission_gap, 0)::BIGINT AS days_to_next_admission,
    later.stay_id AS next_stay_id
FROM admission_gaps AS gaps
LEFT JOIN first_icu_stay AS own ON own.hadm_id = gaps.hadm_id
LEFT JOIN first_icu_stay AS later ON later.hadm_id = next_hadm_id
