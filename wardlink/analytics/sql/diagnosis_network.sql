-- Every ordered pair of code stems that share an admission.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY node) AS admissions
    FROM (
        SELECT DISTINCT hadm_id, {'version': icd_version, 'stem': left(upper(replace(icd_code, '.', '')), 3)} AS node
        FROM diagnoses
        WHERE icd_version IN (9, 10) AND length(replace(icd_code, '.', '')) >= 3
    )
)
SELECT a.node, b.node AS neighbour, a.admissions, b.admissions AS neighbour_admissions, count(*) AS shared
FROM members AS a
JOIN members AS b ON a.hadm_id = b.hadm_id AND a.node <> b.node
GROUP BY ALL
