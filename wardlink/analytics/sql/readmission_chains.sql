-- Every admission's place in its run of 30-day readmissions.
SELECT
    hadm_id,
    subject_id,
    first(hadm_id) OVER (PARTITION BY subject_id, chain_no ORDER BY place) AS index_hadm_id,
    row_number() OVER (PARTITION BY subject_id, chain_no ORDER BY place) AS chain_position,
    count(*) OVER (PARTITION BY subject_id, chain_no) AS chain_length
FROM (
    SELECT *, sum(if(gap > 0 AND gap <= 30, 0, 1)) OVER (PARTITION BY subject_id ORDER BY place) AS chain_no
    FROM (
        SELECT
            *,
            row_number() OVER history AS place,
            (epoch_us(admittime) - epoch_us(lag(dischtime) OVER history)) / 86400e6 AS gap
        FROM admissions
        WINDOW history AS (PARTITION BY subject_id ORDER BY admittime NULLS LAST, hadm_id)
    )
)
