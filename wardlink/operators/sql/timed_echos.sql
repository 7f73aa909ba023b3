-- Echo studies with both of their times parsed.
-- uses: text_times
SELECT subject_id, study_id, taken.moment AS echo_time, note_id, noted.moment AS note_charttime
FROM echo_studies
LEFT JOIN text_times AS taken ON taken.written = study_datetime
LEFT JOIN text_times AS noted ON noted.written = echo_studies.note_charttime
