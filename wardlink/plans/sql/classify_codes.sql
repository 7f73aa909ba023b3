-- Every code in use with the class of its first matching rule in each tier.
-- uses: rule_matches
SELECT icd_code, icd_version, cvd_coarse_category, cvd_fine_category, count(*) AS diagnosis_rows
FROM diagnoses
LEFT JOIN (
    SELECT
        icd_code,
        icd_version,
        arg_min(internal_code, line_no) FILTER (tier = 'coarse') AS cvd_coarse_category,
        arg_min(internal_code, line_no) FILTER (tier = 'fine') AS cvd_fine_category
    FROM rule_matches
    GROUP BY ALL
) USING (icd_code, icd_version)
WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL
GROUP BY ALL
