-- The connected parts of the network of code stems that often come together.
-- uses: diagnosis_network
WITH RECURSIVE ties AS (
    SELECT * FROM diagnosis_network
    WHERE shared >= 3 AND 12 * shared >= admissions + neighbour_admissions - shared
),
reachable(node, admissions, member) AS (
    SELECT node, admissions, node FROM ties
    UNION
    SELECT reachable.node, reachable.admissions, neighbour FROM reachable JOIN ties ON ties.node = member
)
SELECT
    node.version AS icd_version,
    node.stem AS code_stem,
    admissions AS admission_count,
    min(member).version AS group_version,
    min(member).stem AS group_stem,
    count(*) AS group_size
FROM reachable
GROUP BY node, admissions
