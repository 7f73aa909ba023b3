-- The flags and counts of every stay that has a link.
-- uses: link_events, linked_images, linked_ecgs, linked_echos
SELECT
    hadm_id,
    max(if(modality = 'note', 1, 0)) AS has_note,
    count(*) FILTER (modality = 'note') AS note_count,
    max(if(modality = 'cxr', 1, 0)) AS has_cxr,
    (SELECT count(DISTINCT study_id) FROM linked_images WHERE hadm_id = links.hadm_id) AS cxr_study_count,
    count(*) FILTER (modality = 'cxr') AS cxr_image_count,
    max(if(modality = 'ecg', 1, 0)) AS has_ecg,
    (SELECT coalesce(sum(greatest(len(note_links), 1)), 0)::BIGINT
     FROM linked_ecgs WHERE hadm_id = links.hadm_id AND cart_id IS NOT NULL) AS ecg_count,
    max(if(modality = 'echo', 1, 0)) AS has_echo,
    count(DISTINCT event_id) FILTER (modality = 'echo') AS echo_study_count,
    (SELECT count(dicom_filepath)
     FROM linked_echos JOIN echo_records USING (study_id) WHERE hadm_id = links.hadm_id) AS echo_dicom_count
FROM link_events AS links
GROUP BY hadm_id
