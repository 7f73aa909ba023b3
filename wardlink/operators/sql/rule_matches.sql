-- Every code in use with every rule that holds it.
-- uses: expand_range_rules
SELECT codes.icd_code, rules.*
FROM (
    SELECT DISTINCT icd_code, icd_version, upper(replace(icd_code, '.', '')) AS clean FROM diagnoses
) AS codes
JOIN expand_range_rules AS rules
  ON rules.icd_version = codes.icd_version
 AND length(clean) >= 3
 AND left(clean, length(range_min)) BETWEEN range_min AND range_max
