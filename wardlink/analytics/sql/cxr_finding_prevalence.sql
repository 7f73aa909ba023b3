-- X-rayed stays per coarse class and finding, by the strongest label among their images.
-- uses: cohort_stays, matched_cxr_metadata
SELECT
    cvd_coarse_category,
    finding,
    count(*) FILTER (state = 'positive') AS positive_stays,
    count(*) FILTER (state = 'uncertain') AS uncertain_stays,
    count(*) FILTER (state = 'negative') AS negative_stays,
    count(*) FILTER (state IS NULL) AS unmentioned_stays,
    positive_stays / count(*) AS prevalence
FROM (
    SELECT
        hadm_id,
        finding,
        CASE WHEN bool_or(mark = 1) THEN 'positive'
             WHEN bool_or(mark = -1) THEN 'uncertain'
             WHEN bool_or(mark = 0) THEN 'negative'
        END AS state
    FROM matched_cxr_metadata
    UNPIVOT INCLUDE NULLS (mark FOR finding IN (COLUMNS(* EXCLUDE (
        subject_id, hadm_id, study_id, dicom_id, cxr_time, view_position, cxr_image_path_relative
    ))))
    GROUP BY hadm_id, finding
)
JOIN (SELECT hadm_id, unnest(coarse_classes) AS cvd_coarse_category FROM cohort_stays) USING (hadm_id)
GROUP BY cvd_coarse_category, finding
