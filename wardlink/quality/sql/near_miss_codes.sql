-- Unknown codes without a class that have one once trimmed or read in another version.
-- uses: classified_cohort, expand_range_rules
SELECT
    written_code,
    written_version,
    icd_code,
    icd_version,
    diagnosis_rows,
    admission_count,
    arg_min(internal_code, line_no) AS missed_class
FROM (
    SELECT
        diagnoses.icd_code AS written_code,
        icd_version AS written_version,
        regexp_replace(diagnoses.icd_code, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g') AS icd_code,
        count(*) AS diagnosis_rows,
        count(DISTINCT hadm_id) AS admission_count
    FROM diagnoses
    ANTI JOIN icd_titles USING (icd_code, icd_version)
    ANTI JOIN classified_cohort USING (icd_code, icd_version)
    GROUP BY written_code, written_version
)
JOIN expand_range_rules
  ON tier = 'coarse'
 AND length(replace(icd_code, '.', '')) >= 3
 AND left(upper(replace(icd_code, '.', '')), length(range_min)) BETWEEN range_min AND range_max
GROUP BY ALL
