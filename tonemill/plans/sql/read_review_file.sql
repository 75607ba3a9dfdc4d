SELECT file_pos,
    CASE WHEN regexp_full_match(field[1], '[+-]?\d+') THEN try_cast(field[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(field[2], '[+-]?\d+') THEN try_cast(field[2] AS INT) END AS rating,
    CASE WHEN regexp_full_match(field[3], '[+-]?\d+') THEN try_cast(field[3] AS BIGINT) END
        AS business_id,
    CASE WHEN regexp_full_match(rest, '"([^"]|"")*"') THEN replace(rest[2:-2], '""', '"')
        ELSE coalesce(field[4], '') END AS message,
    CASE WHEN message = '' THEN 'no_text' WHEN rating IS NULL THEN 'bad_rating' ELSE 'ok' END AS status
FROM (
    SELECT file_pos, string_split(line_text, '~') AS field, array_to_string(field[4:], '~') AS rest
    FROM review_lines
)
