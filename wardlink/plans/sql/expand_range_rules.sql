-- One rule per range in the class lists.
SELECT
    line_no,
    icd_version,
    piece_no::INTEGER AS piece_no,
    tier,
    internal_code,
    upper(replace(bounds[1], '.', '')) AS range_min,
    upper(replace(bounds[-1], '.', '')) AS range_max
FROM (
    SELECT
        *,
        [regexp_replace(token, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g')
         FOR token IN string_split(piece, if(contains(piece, '–'), '–', '-'))] AS bounds
    FROM (
        SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
        FROM (
            SELECT *, 9::BIGINT AS icd_version, string_split(icd9_code, '/') AS pieces FROM disease_classes
            UNION ALL
            SELECT *, 10, string_split(icd10_code, '/') FROM disease_classes
        )
    )
)
WHERE bounds[1] <> ''
