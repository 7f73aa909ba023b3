-- ECGs with their time parsed.
-- uses: text_times
SELECT ecg_measurements.* REPLACE (moment AS ecg_time)
FROM ecg_measurements
LEFT JOIN text_times ON written = ecg_time
