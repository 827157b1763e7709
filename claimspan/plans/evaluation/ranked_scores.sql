-- Holdout scores ranked within each model, NaN read as missing.
SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC NULLS LAST, ssn_id) AS rank,
       count(*) OVER (PARTITION BY model) AS model_rows
FROM (
    SELECT model, ssn_id, label, if(isnan(predict_score), NULL, predict_score) AS score
    FROM holdout_scores
)
