-- X-ray images with their date and time text made one timestamp.
SELECT
    *,
    CASE WHEN regexp_full_match(study_date, '[0-9]{8}')
          AND study_date NOT LIKE '0000%'
          AND regexp_full_match(split_part(study_time, '.', 1), '[0-9]{1,6}')
         THEN try_strptime(study_date || ' ' || lpad(split_part(study_time, '.', 1), 6, '0'), '%Y%m%d %H%M%S')
    END AS cxr_time
FROM cxr_images
