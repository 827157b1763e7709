-- with: ranked_scores
SELECT model, threshold_pct, count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (is_flagged AND label = 1) AS hits,
       avg((is_flagged = (label = 1))::INT) AS accuracy, hits / nullif(flagged, 0) AS precision,
       hits / nullif(count(*) FILTER (label = 1), 0) AS recall,
       row_number() OVER (PARTITION BY model ORDER BY accuracy DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT *, score > threshold_pct / 100 AS is_flagged
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM ranked_scores)
    WHERE score IS NOT NULL
)
GROUP BY model, threshold_pct
