-- Each patient's year after their first usable cohort stay.
-- uses: cohort_stays
WITH usable AS (SELECT * FROM admissions WHERE admittime <= dischtime),
periods AS (
    SELECT
        subject_id, hadm_id AS index_hadm_id, main_class, dischtime AS followup_start,
        coalesce(first_death, dod) AS death_time,
        CASE WHEN hospital_expire_flag = 1 OR death_time < dischtime THEN dischtime
             WHEN death_time < dischtime + INTERVAL 365 DAY THEN death_time
             ELSE dischtime + INTERVAL 365 DAY
        END AS followup_end,
        if(hospital_expire_flag = 1 OR death_time <= followup_end, 1, 0) AS died
    FROM (
        FROM cohort_stays WHERE admittime <= dischtime
        QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) = 1
    ) AS stay
    JOIN (SELECT subject_id, min(deathtime) AS first_death FROM admissions GROUP BY ALL) USING (subject_id)
    LEFT JOIN patients USING (subject_id)
),
-- Follow-up is cut at every admission and discharge; each piece is wholly in hospital or out of it.
pieces AS (
    SELECT subject_id, moment AS opens, lead(moment) OVER (PARTITION BY subject_id ORDER BY moment) AS closes
    FROM (
        SELECT subject_id, least(greatest(unnest([admittime, dischtime]), followup_start), followup_end) AS moment
        FROM usable JOIN periods USING (subject_id)
    )
),
in_hospital AS (
    SELECT subject_id, sum(epoch_us(closes) - epoch_us(opens)) AS micros
    FROM pieces
    WHERE EXISTS (FROM usable WHERE subject_id = pieces.subject_id AND admittime <= opens AND closes <= dischtime)
    GROUP BY subject_id
)
SELECT
    subject_id, index_hadm_id, main_class, followup_start, followup_end, death_time, died,
    (SELECT count(*) FROM usable
     WHERE subject_id = periods.subject_id AND admittime > followup_start AND admittime <= followup_end
    ) AS readmissions,
    coalesce(micros, 0) / 86400e6 AS hospital_days,
    (epoch_us(followup_end) - epoch_us(followup_start) - coalesce(micros, 0)) / 86400e6 AS days_alive_out
FROM periods LEFT JOIN in_hospital USING (subject_id)
