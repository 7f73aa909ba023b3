-- The diagnoses that each rule matches and wins.
-- uses: expand_range_rules, rule_matches, classify_codes
SELECT
    line_no, icd_version, piece_no, tier, internal_code,
    coalesce(sum(diagnosis_rows), 0)::BIGINT AS matched_rows,
    coalesce(sum(diagnosis_rows) FILTER (place = 1), 0)::BIGINT AS won_rows,
    coalesce(sum(diagnosis_rows) FILTER (place = 1 AND cvd_coarse_category IS NULL), 0)::BIGINT
        AS outside_cohort_rows,
    CASE WHEN matched_rows = 0 THEN 'unused'
         WHEN won_rows = 0 THEN 'hidden'
         WHEN won_rows < matched_rows THEN 'partly_hidden'
         ELSE 'active'
    END AS rule_status
FROM expand_range_rules
LEFT JOIN (
    SELECT
        line_no, icd_version, piece_no, diagnosis_rows, cvd_coarse_category,
        row_number() OVER (PARTITION BY icd_code, icd_version, tier ORDER BY line_no, piece_no) AS place
    FROM rule_matches
    JOIN classify_codes USING (icd_code, icd_version)
) USING (line_no, icd_version, piece_no)
GROUP BY line_no, icd_version, piece_no, tier, internal_code
