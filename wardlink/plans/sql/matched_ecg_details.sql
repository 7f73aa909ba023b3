-- The linked ECGs with their waveform path, note links and note text.
-- uses: linked_ecg_notes, first_note_texts
SELECT
    subject_id, hadm_id, study_id, cart_id, ecg_time,
    waveform_path AS ecg_waveform_path_relative,
    note_id, note_seq, charttime, COLUMNS('^report_\d+$'), bandwidth, filtering,
    rr_interval, p_onset, p_end, qrs_onset, qrs_end, t_end, p_axis, qrs_axis, t_axis,
    text AS ecg_note_text
FROM linked_ecg_notes
LEFT JOIN first_note_texts USING (note_id)
