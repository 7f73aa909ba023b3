-- Each column of the final details table, described from its cells as JSON.
-- uses: clean_dataset
WITH kinds AS (
    UNPIVOT (SELECT typeof(any_value(COLUMNS(*))) FROM clean_dataset) ON COLUMNS(*) INTO NAME column_name VALUE kind
),
cells AS (
    SELECT column_name, if(kind LIKE '%[]', cell, if(cell = 'null', '[]', '[' || cell || ']'))::JSON ->> '$[*]' AS items
    FROM (
        UNPIVOT (SELECT coalesce(to_json(COLUMNS(*))::VARCHAR, 'null') FROM clean_dataset)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    JOIN kinds USING (column_name)
),
by_row AS (
    SELECT column_name, count(*) AS total, count(*) FILTER (len(items) = 0) AS missing, max(len(items)) AS longest
    FROM cells GROUP BY column_name
)
SELECT
    column_name, coalesce(total, 0) AS row_count, coalesce(missing, 0) AS missing_rows,
    count(item) AS value_count, count(DISTINCT item) AS distinct_values,
    min(if(kind LIKE '%INT%', item, NULL)::BIGINT) AS min_number,
    max(if(kind LIKE '%INT%', item, NULL)::BIGINT) AS max_number,
    min(if(kind LIKE 'TIMESTAMP%', item, NULL)::TIMESTAMP) AS min_time,
    max(if(kind LIKE 'TIMESTAMP%', item, NULL)::TIMESTAMP) AS max_time,
    if(kind LIKE '%[]', longest, NULL) AS longest_list
FROM kinds
LEFT JOIN by_row USING (column_name)
LEFT JOIN (SELECT column_name, unnest(items) AS item FROM cells) USING (column_name)
GROUP BY column_name, kind, total, missing, longest
