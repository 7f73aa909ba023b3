-- How common each machine statement is per main class.
-- uses: linked_ecgs
SELECT
    main_class,
    statement_text,
    count(DISTINCT study_id) AS study_count,
    count(DISTINCT hadm_id) AS stay_count,
    study_count / (SELECT count(DISTINCT study_id) FROM linked_ecgs WHERE main_class = said.main_class) AS share
FROM (
    SELECT *, trim(regexp_replace(lower(line), '[\s\v]+', ' ', 'g'), ' ') AS statement_text
    FROM (SELECT main_class, hadm_id, study_id, unnest([*COLUMNS('^report_\d+$')]) AS line FROM linked_ecgs)
) AS said
WHERE statement_text <> ''
GROUP BY main_class, statement_text
