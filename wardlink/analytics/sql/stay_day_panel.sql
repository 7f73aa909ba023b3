-- Each day of each cohort stay with its events, and the latest heart rate and X-ray findings so far.
-- uses: cohort_stays, link_events, linked_ecgs, linked_images
WITH days AS (
    SELECT *, admittime + to_days(stay_day) AS opens, admittime + to_days(stay_day + 1) AS closes
    FROM (
        SELECT hadm_id, subject_id, admittime,
               unnest(range((epoch_us(dischtime) - epoch_us(admittime)) // 86400000000 + 1))::INTEGER AS stay_day
        FROM cohort_stays WHERE admittime <= dischtime
    )
),
counts AS (
    SELECT
        days.hadm_id, stay_day, days.subject_id,
        count(DISTINCT event_id) FILTER (modality = 'note') AS day_notes,
        count(DISTINCT event_id) FILTER (modality = 'cxr') AS day_images,
        count(DISTINCT event_id) FILTER (modality = 'ecg') AS day_ecgs,
        count(DISTINCT event_id) FILTER (modality = 'echo') AS day_echos
    FROM days
    LEFT JOIN (FROM link_events WHERE linked_by = 'time') AS link
        ON link.hadm_id = days.hadm_id AND event_time >= opens AND event_time < closes
    GROUP BY ALL
),
rates AS (
    SELECT days.hadm_id, stay_day, 60000 / rr_interval AS heart_rate,
           ((epoch_us(ecg_time) - epoch_us(days.admittime)) // 86400000000)::INTEGER AS heart_rate_day
    FROM days JOIN linked_ecgs AS ecg ON ecg.hadm_id = days.hadm_id AND ecg_time < closes
    WHERE rr_interval BETWEEN 1 AND 5000
    QUALIFY row_number() OVER (PARTITION BY days.hadm_id, stay_day ORDER BY ecg_time DESC, study_id DESC) = 1
),
images AS (
    SELECT
        days.hadm_id, stay_day,
        [name FOR name IN [
            if(atelectasis = 1, 'atelectasis', ''), if(cardiomegaly = 1, 'cardiomegaly', ''),
            if(consolidation = 1, 'consolidation', ''), if(edema = 1, 'edema', ''),
            if(enlarged_cardiomediastinum = 1, 'enlarged_cardiomediastinum', ''), if(fracture = 1, 'fracture', ''),
            if(lung_lesion = 1, 'lung_lesion', ''), if(lung_opacity = 1, 'lung_opacity', ''),
            if(no_finding = 1, 'no_finding', ''), if(pleural_effusion = 1, 'pleural_effusion', ''),
            if(pleural_other = 1, 'pleural_other', ''), if(pneumonia = 1, 'pneumonia', ''),
            if(pneumothorax = 1, 'pneumothorax', ''), if(support_devices = 1, 'support_devices', '')
        ] IF name <> ''] AS cxr_findings,
        ((epoch_us(cxr_time) - epoch_us(admittime)) // 86400000000)::INTEGER AS cxr_day
    FROM days JOIN linked_images AS image ON image.hadm_id = days.hadm_id AND cxr_time < closes
    QUALIFY row_number() OVER (PARTITION BY days.hadm_id, stay_day ORDER BY cxr_time DESC, study_id DESC) = 1
)
FROM counts LEFT JOIN rates USING (hadm_id, stay_day) LEFT JOIN images USING (hadm_id, stay_day)
