-- with: regular_claims
SELECT week_end_date, list_avg(quantile_cont(total_pay, [0.45, 0.55])) AS fuzzy_med,
       count(DISTINCT ssn_id) AS number_individuals,
       abs(fuzzy_med - quantile_cont(total_pay, 0.5)) <= 0.001 AS equals_true_median
FROM regular_claims
WHERE total_pay IS NOT NULL
GROUP BY week_end_date
HAVING number_individuals >= 10
