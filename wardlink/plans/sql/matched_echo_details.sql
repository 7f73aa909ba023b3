-- The files of the linked echo studies with the study's note text.
-- uses: linked_echos, first_note_texts
SELECT
    linked_echos.subject_id, hadm_id, study_id, echo_time, note_id, note_charttime,
    dicom_filepath AS echo_dicom_path_relative,
    text AS echo_note_text
FROM linked_echos
LEFT JOIN echo_records USING (study_id)
LEFT JOIN first_note_texts USING (note_id)
