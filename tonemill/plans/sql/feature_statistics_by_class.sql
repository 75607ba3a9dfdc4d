SELECT label, feature_index, count(*) AS example_count,
    count(*) FILTER (feature_value <> 0) AS nonzero_count,
    avg(feature_value) AS mean_value, stddev_pop(feature_value) AS stddev_value,
    min(feature_value) AS min_value, max(feature_value) AS max_value
FROM features JOIN verdicts USING (origin, id)
WHERE origin = 'rated train' AND stem_count > 0 AND feature_index < 18
GROUP BY ALL
