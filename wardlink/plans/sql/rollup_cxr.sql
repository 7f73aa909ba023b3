-- The X-ray lists of each stay that has images.
-- uses: linked_images
SELECT
    hadm_id,
    list_sort(list_distinct(list(study_id))) AS matched_cxr_study_ids,
    list_filter(
        list(COLUMNS(* EXCLUDE (hadm_id, study_id)) ORDER BY times, study_id, dicom_ids),
        lambda value: value IS NOT NULL
    ) AS 'matched_cxr_\0',
    count(dicom_ids) AS cxr_image_count,
    count(DISTINCT study_id) AS cxr_study_count,
    1 AS has_cxr
FROM (
    SELECT
        hadm_id, study_id, dicom_id AS dicom_ids, cxr_time AS times, view_position AS positions,
        image_path AS image_paths, report_path AS report_paths,
        atelectasis, cardiomegaly, consolidation, edema, enlarged_cardiomediastinum, fracture, lung_lesion,
        lung_opacity, no_finding, pleural_effusion, pleural_other, pneumonia, pneumothorax, support_devices
    FROM linked_images
)
GROUP BY hadm_id
