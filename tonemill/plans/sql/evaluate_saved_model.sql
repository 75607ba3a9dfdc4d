SELECT target_label, count(label) AS example_count,
    count(*) FILTER (label = target_label) AS actual_count,
    count(*) FILTER (prediction = target_label) AS predicted_count,
    count(*) FILTER (label = target_label AND prediction = target_label) AS correct_count,
    correct_count / nullif(predicted_count, 0) AS precision_score,
    correct_count / nullif(actual_count, 0) AS recall_score,
    2 * precision_score * recall_score / nullif(precision_score + recall_score, 0) AS f1_score
FROM (SELECT unnest([0, 1]) AS target_label)
LEFT JOIN (SELECT *, unnest([0, 1]) AS target_label FROM scored_tests) USING (target_label)
GROUP BY target_label
