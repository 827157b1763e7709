WITH bins AS (
    SELECT model, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT model FROM holdout_scores)
),
large_bins AS (
    SELECT model, least(floor(50 * predict_score), 49) AS bin, count(DISTINCT ssn_id) AS people
    FROM holdout_scores
    WHERE predict_score BETWEEN 0 AND 1 AND NOT isnan(predict_score)
    GROUP BY ALL
    HAVING people >= 10
)
SELECT model, bins.bin, bins.bin / 50 AS lower_edge, people, people IS NULL AS suppressed
FROM bins
LEFT JOIN large_bins USING (model, bin)
