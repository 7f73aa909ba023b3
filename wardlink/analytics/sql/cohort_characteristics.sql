-- Traits of the cohort stays with a link against those without.
-- uses: cohort_stays, admission_outcomes, link_events
SELECT
    characteristic,
    count(trait) FILTER (is_clean) AS clean_stays,
    avg(trait) FILTER (is_clean) AS clean_mean,
    count(trait) FILTER (NOT is_clean) AS dropped_stays,
    avg(trait) FILTER (NOT is_clean) AS dropped_mean,
    (clean_mean - dropped_mean)
        / nullif(sqrt((var_samp(trait) FILTER (is_clean) + var_samp(trait) FILTER (NOT is_clean)) / 2), 0)
        AS standardized_difference
FROM (
    SELECT
        hadm_id IN (SELECT hadm_id FROM link_events) AS is_clean,
        anchor_age AS age,
        (gender = 'F')::INTEGER AS is_female,
        (curr_stay_id IS NOT NULL)::INTEGER AS had_icu,
        CASE WHEN stay.admittime <= stay.dischtime
             THEN (epoch_us(stay.dischtime) - epoch_us(stay.admittime)) / 86400e6
        END AS stay_days,
        cohort_rows AS cohort_diagnoses,
        mortality_in_hospital, mortality_30d, readmission_30d_hosp, readmission_30d_icu
    FROM cohort_stays AS stay
    JOIN admission_outcomes USING (subject_id, hadm_id)
    LEFT JOIN patients USING (subject_id)
)
UNPIVOT INCLUDE NULLS (trait FOR characteristic IN (COLUMNS(* EXCLUDE (is_clean))))
GROUP BY characteristic
