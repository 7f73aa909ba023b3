-- The text of each linked note's earliest version.
-- uses: matched_note_content
SELECT note_id, text
FROM matched_note_content
WHERE note_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY charttime NULLS LAST, text NULLS LAST) = 1
