SELECT {{lowered(trimmed)}} AS entry
FROM (
    SELECT regexp_replace(
        line_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS trimmed
    FROM exclusion_lines
)
WHERE trimmed <> ''
