-- The ten codes of each coarse class that the most admissions carry.
-- uses: classified_cohort
SELECT
    cvd_coarse_category,
    (row_number() OVER (
        PARTITION BY cvd_coarse_category ORDER BY admission_count DESC, codes.icd_version, clean_code
    ))::INTEGER AS code_rank,
    codes.icd_version,
    clean_code,
    long_title,
    admission_count
FROM (
    SELECT
        cvd_coarse_category,
        icd_version,
        upper(replace(icd_code, '.', '')) AS clean_code,
        count(DISTINCT hadm_id) AS admission_count
    FROM classified_cohort
    GROUP BY ALL
) AS codes
LEFT JOIN icd_titles AS titles ON titles.icd_code = clean_code AND titles.icd_version = codes.icd_version
QUALIFY code_rank <= 10
