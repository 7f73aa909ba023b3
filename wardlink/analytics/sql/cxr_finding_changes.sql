-- Findings of a stay's first X-ray study against those of its last.
-- uses: linked_images
WITH shown AS (
    SELECT subject_id, study_id, list(finding ORDER BY finding) AS findings
    FROM cxr_studies
    UNPIVOT (mark FOR finding IN (COLUMNS(* EXCLUDE (study_id, subject_id, report_path, report_file))))
    WHERE mark = 1 AND finding <> 'no_finding'
    GROUP BY subject_id, study_id
),
studies AS (
    SELECT hadm_id, study_id, taken, coalesce(findings, []) AS findings
    FROM (SELECT subject_id, hadm_id, study_id, min(cxr_time) AS taken FROM linked_images GROUP BY ALL)
    LEFT JOIN shown USING (subject_id, study_id)
)
SELECT
    hadm_id,
    earliest.study_id AS first_study_id,
    latest.study_id AS last_study_id,
    (epoch_us(latest.taken) - epoch_us(earliest.taken)) / 3600e6 AS hours_between,
    [item FOR item IN latest.findings IF NOT list_contains(earliest.findings, item)] AS appeared,
    [item FOR item IN earliest.findings IF NOT list_contains(latest.findings, item)] AS cleared,
    [item FOR item IN earliest.findings IF list_contains(latest.findings, item)] AS persisted
FROM (
    SELECT
        hadm_id,
        first(studies ORDER BY taken, study_id) AS earliest,
        last(studies ORDER BY taken, study_id) AS latest
    FROM studies
    GROUP BY hadm_id
    HAVING count(*) >= 2
)
