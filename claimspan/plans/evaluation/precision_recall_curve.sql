-- with: ranked_scores
SELECT model, ssn_id, label, score AS predict_score, rank,
       count(*) FILTER (label = 1) OVER (PARTITION BY model ORDER BY rank) AS hits,
       hits / rank AS precision,
       hits / nullif(count(*) FILTER (label = 1) OVER (PARTITION BY model), 0) AS recall,
       rank / model_rows AS k
FROM ranked_scores
