SELECT review_id, cleaned AS message,
    coalesce(length(message) - length(cleaned), 0)::INT AS removed_count
FROM (
    SELECT *, array_to_string(list_transform(
        string_split(coalesce(message, ''), chr(10)),
        lambda line: regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$|[\x00-\x1f]', '', 'g')
    ), '') AS cleaned
    FROM reviews
)
