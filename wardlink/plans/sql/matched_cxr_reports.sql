-- The report of each linked study, once per stay and time.
-- uses: linked_images
SELECT DISTINCT
    subject_id,
    hadm_id,
    study_id,
    cxr_time,
    CASE WHEN report_path <> '' AND octet_length(report_file) > 0
         THEN regexp_replace(try(decode(report_file)), '\r\n?', chr(10), 'g')
    END AS report_text,
    report_path AS cxr_report_path
FROM linked_images
