-- with: ranked_scores
WITH counts AS (
    SELECT model, positive_class,
           count(*) FILTER (predicted = positive_class AND actual = positive_class) AS tp,
           count(*) FILTER (predicted = positive_class AND actual <> positive_class) AS fp,
           count(*) FILTER (predicted <> positive_class AND actual <> positive_class) AS tn,
           count(*) FILTER (predicted <> positive_class AND actual = positive_class) AS fn
    FROM (
        SELECT model, (score > 0.8::DOUBLE)::INT AS predicted, (label = 1)::INT AS actual,
               unnest([0, 1]) AS positive_class
        FROM ranked_scores
        WHERE score IS NOT NULL
    )
    GROUP BY model, positive_class
)
SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
       tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS ppv,
       tn / nullif(tn + fn, 0) AS npv, (tp + fn) / (tp + fp + tn + fn) AS prevalence,
       (sensitivity + specificity) / 2 AS balanced_accuracy,
       2 * (tp * tn - fp * fn) / nullif((tp + fp) * (fp + tn) + (tp + fn) * (fn + tn), 0) AS kappa
FROM counts
