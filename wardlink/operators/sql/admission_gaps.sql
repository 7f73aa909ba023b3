-- Every admission with the unrounded days from discharge to death and to the next admission.
SELECT
    *,
    (epoch_us(final_death_date) - epoch_us(dischtime)) / 86400e6 AS death_gap,
    (epoch_us(next_admittime) - epoch_us(dischtime)) / 86400e6 AS readmission_gap
FROM (
    SELECT
        admissions.*,
        dod,
        coalesce(deathtime, dod) AS final_death_date,
        lead(hadm_id) OVER history AS next_hadm_id,
        lead(admittime) OVER history AS next_admittime
    FROM admissions
    LEFT JOIN patients USING (subject_id)
    WINDOW history AS (PARTITION BY subject_id ORDER BY admittime NULLS LAST, hadm_id)
)
