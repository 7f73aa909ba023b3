-- Each code stem outside the coarse classes, tested for an excess of each outcome among the cohort stays.
-- uses: cohort_stays, admission_outcomes, classify_codes
WITH outcomes AS (
    SELECT
        subject_id, hadm_id,
        unnest(['mortality_in_hospital', 'mortality_30d', 'readmission_30d_hosp', 'readmission_30d_icu']) AS outcome,
        unnest([mortality_in_hospital, mortality_30d, readmission_30d_hosp, readmission_30d_icu]) AS label
    FROM admission_outcomes SEMI JOIN cohort_stays USING (hadm_id)
),
stems AS (
    SELECT DISTINCT subject_id, hadm_id, icd_version, left(upper(replace(icd_code, '.', '')), 3) AS code_stem
    FROM diagnoses JOIN classify_codes USING (icd_code, icd_version)
    WHERE cvd_coarse_category IS NULL AND icd_version IN (9, 10) AND length(code_stem) = 3
),
counted AS (
    SELECT icd_version, code_stem, outcome, count(*) AS n, count(*) FILTER (label = 1) AS case_count
    FROM stems JOIN outcomes USING (subject_id, hadm_id)
    GROUP BY ALL
),
terms AS (
    SELECT *, unnest(range(case_count, least(n, cases) + 1)) AS k
    FROM counted
    JOIN (SELECT outcome, count(*) AS stays, count(*) FILTER (label = 1) AS cases FROM outcomes GROUP BY ALL)
        USING (outcome)
),
tested AS (
    SELECT
        icd_version, code_stem, outcome, n AS stay_count, case_count, n * cases / stays AS expected_cases,
        greatest(1e-300, sum(exp(
            lgamma(cases + 1) - lgamma(k + 1) - lgamma(cases - k + 1)
            + lgamma(stays - cases + 1) - lgamma(n - k + 1) - lgamma(stays - cases - n + k + 1)
            - lgamma(stays + 1) + lgamma(n + 1) + lgamma(stays - n + 1)
        ))) AS p_value
    FROM terms
    GROUP BY ALL
)
SELECT * EXCLUDE (scaled), min(scaled) OVER (PARTITION BY outcome ORDER BY p_value DESC) AS q_value
FROM (
    SELECT *, p_value * count(*) OVER (PARTITION BY outcome) / row_number() OVER by_p_value AS scaled
    FROM tested
    WINDOW by_p_value AS (PARTITION BY outcome ORDER BY p_value)
)
