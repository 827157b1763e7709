-- with: ranked_scores
SELECT model, ssn_id, rank, score AS predict_score, count(*) OVER (PARTITION BY ssn_id) AS picked_by
FROM ranked_scores
WHERE rank <= model_rows // 10 AND score IS NOT NULL
