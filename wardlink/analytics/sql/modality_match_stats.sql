-- Links and linked admissions per modality.
-- uses: link_events, matched_cxr_reports, linked_echos
SELECT
    modality,
    count(hadm_id) AS matched_rows,
    count(DISTINCT hadm_id) AS admission_count,
    CASE modality
        WHEN 'cxr' THEN (SELECT count(*) FROM matched_cxr_reports)
        WHEN 'echo' THEN (
            SELECT count(DISTINCT dicom_filepath) FROM linked_echos JOIN echo_records USING (study_id)
        )
    END AS detail_count
FROM (SELECT unnest(['note', 'cxr', 'ecg', 'echo']) AS modality)
LEFT JOIN link_events USING (modality)
GROUP BY modality
