-- Each imaging study with the closest ECG of the same stay.
-- uses: linked_images, linked_echos, linked_ecgs
SELECT
    modality,
    hadm_id,
    imaging.study_id,
    imaging_time,
    ecg.study_id AS ecg_study_id,
    ecg_time,
    (epoch_us(ecg_time) - epoch_us(imaging_time)) / 60e6 AS offset_minutes
FROM (
    SELECT 'cxr' AS modality, hadm_id, study_id, min(cxr_time) AS imaging_time FROM linked_images GROUP BY ALL
    UNION ALL SELECT 'echo', hadm_id, study_id, echo_time FROM linked_echos
) AS imaging
LEFT JOIN linked_ecgs AS ecg USING (hadm_id)
QUALIFY row_number() OVER (
    PARTITION BY modality, hadm_id, imaging.study_id ORDER BY abs(offset_minutes), ecg_time, ecg.study_id
) = 1
