-- Weighted PageRank of the code stems after 20 steps.
-- uses: diagnosis_network
WITH RECURSIVE nodes AS (
    SELECT node, count(*) AS neighbour_count, sum(shared)::BIGINT AS strength, count(*) OVER () AS total
    FROM diagnosis_network
    GROUP BY node
),
ranks(step, node, centrality) AS (
    SELECT 0, node, 1 / total FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15::DOUBLE / total + 0.85::DOUBLE * sum(centrality * shared / strength)
    FROM ranks
    JOIN nodes USING (node)
    JOIN diagnosis_network USING (node)
    WHERE step < 20
    GROUP BY step, neighbour, total
)
SELECT node.version AS icd_version, node.stem AS code_stem, neighbour_count, strength, centrality
FROM ranks
JOIN nodes USING (node)
WHERE step = 20
