-- The readings of the linked ECGs, once per note link.
-- uses: linked_ecg_notes
SELECT
    subject_id, study_id, cart_id, ecg_time, COLUMNS('^report_\d+$'), bandwidth, filtering,
    rr_interval, p_onset, p_end, qrs_onset, qrs_end, t_end, p_axis, qrs_axis, t_axis, hadm_id
FROM linked_ecg_notes
