-- Every patient with an onset, followed towards every other class of its tier.
-- uses: classified_cohort
WITH onsets AS (
    SELECT subject_id, tier, class, min(admittime) AS onset
    FROM (
        SELECT subject_id, hadm_id, unnest(['coarse', 'fine']) AS tier,
               unnest([cvd_coarse_category, cvd_fine_category]) AS class
        FROM classified_cohort
    )
    JOIN admissions USING (subject_id, hadm_id)
    WHERE class IS NOT NULL AND admittime IS NOT NULL
    GROUP BY ALL
),
risks AS (
    SELECT
        origin.tier, origin.class AS from_class, target.class AS to_class, later.onset IS NOT NULL AS has_progressed,
        epoch_us(coalesce(later.onset, last_seen)) - epoch_us(origin.onset) AS micros
    FROM onsets AS origin
    JOIN (SELECT subject_id, max(greatest(admittime, dischtime)) AS last_seen FROM admissions GROUP BY ALL)
        USING (subject_id)
    JOIN (SELECT DISTINCT tier, class FROM onsets) AS target
        ON target.tier = origin.tier AND target.class <> origin.class
    LEFT JOIN onsets AS later
        ON later.subject_id = origin.subject_id AND later.tier = origin.tier AND later.class = target.class
    WHERE later.onset IS NULL OR later.onset > origin.onset
)
SELECT
    tier, from_class, to_class, count(*) AS at_risk, count(*) FILTER (has_progressed) AS progressed,
    sum(micros)::DOUBLE / (365.25 * 86400e6) AS person_years,
    progressed / nullif(person_years, 0) AS yearly_rate,
    median(micros / 86400e6) FILTER (has_progressed) AS median_days
FROM risks
GROUP BY tier, from_class, to_class
