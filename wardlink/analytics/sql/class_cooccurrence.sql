-- Pairs of fine classes that share a stay.
-- uses: cohort_stays
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY fine_class) AS stays
    FROM (SELECT hadm_id, unnest(fine_classes) AS fine_class FROM cohort_stays)
)
SELECT
    a.fine_class AS class_a,
    b.fine_class AS class_b,
    count(*) AS both_stays,
    a.stays AS a_stays,
    b.stays AS b_stays,
    both_stays * (SELECT count(*) FROM cohort_stays) / (a_stays * b_stays) AS lift
FROM members AS a
JOIN members AS b ON a.hadm_id = b.hadm_id AND a.fine_class < b.fine_class
GROUP BY class_a, class_b, a_stays, b_stays
