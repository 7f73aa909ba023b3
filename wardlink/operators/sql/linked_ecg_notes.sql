-- The linked ECGs once per note link, or once without any.
-- uses: linked_ecgs, text_times
SELECT ecg.* EXCLUDE (link), link.note_id, link.note_seq, moment AS charttime
FROM (SELECT *, unnest(if(len(note_links) > 0, note_links, [NULL])) AS link FROM linked_ecgs) AS ecg
LEFT JOIN text_times ON written = link.charttime
