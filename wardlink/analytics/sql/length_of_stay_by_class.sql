-- The distribution of days in hospital per coarse class and ICU use.
-- uses: cohort_stays
SELECT
    cvd_coarse_category,
    had_icu,
    count(*) AS stay_count,
    avg(stay_days) AS mean_days,
    quantile_cont(stay_days, 0.25) AS p25_days,
    quantile_cont(stay_days, 0.5) AS median_days,
    quantile_cont(stay_days, 0.75) AS p75_days,
    max(stay_days) AS max_days
FROM (
    SELECT
        unnest(coarse_classes) AS cvd_coarse_category,
        if(hadm_id IN (SELECT hadm_id FROM icustays), 1, 0) AS had_icu,
        (epoch_us(dischtime) - epoch_us(admittime)) / 86400e6 AS stay_days
    FROM cohort_stays
    WHERE admittime <= dischtime
)
GROUP BY cvd_coarse_category, had_icu
