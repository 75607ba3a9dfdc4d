SELECT user_id, coalesce(rating, -1) AS rating, business_id,
    array_to_string(list_transform(
        string_split(coalesce(message, ''), chr(10)),
        lambda line: regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$|[\x00-\x1f]', '', 'g')
    ), '') AS message
FROM reviews
