-- with: ranked_scores
WITH cuts AS (
    SELECT *, model_rows * k_pct // 100 AS pop_at_k,
           max(if(rank = pop_at_k, score, NULL)) OVER (PARTITION BY model, k_pct) AS threshold
    FROM (SELECT *, unnest([1, 5, 10, 20, 50]) AS k_pct FROM ranked_scores)
)
SELECT model, k_pct, pop_at_k,
       avg((label = 1)::INT) FILTER (rank <= pop_at_k) AS precision_at_k,
       sum((label = 1)::INT) FILTER (rank <= pop_at_k) / nullif(count(*) FILTER (label = 1), 0)
           AS recall_at_k,
       threshold,
       CASE WHEN threshold IS NOT NULL
            THEN avg((coalesce(score > threshold, false) = (label = 1))::INT) END AS accuracy
FROM cuts
GROUP BY model, k_pct, pop_at_k, threshold
