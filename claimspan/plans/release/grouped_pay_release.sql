-- with: regular_claims
WITH paid AS (
    SELECT unnest(['industry', 'region']) AS dimension,
           unnest([if(classified, naics_maj_code_rv, NULL), region]) AS category, ssn_id, total_pay
    FROM regular_claims
    WHERE total_pay IS NOT NULL
)
SELECT dimension, category, count(*) AS person_weeks, count(DISTINCT ssn_id) AS number_individuals,
       list_avg(quantile_cont(total_pay, [0.2, 0.3])) AS fuzzy_q1,
       list_avg(quantile_cont(total_pay, [0.45, 0.55])) AS fuzzy_med,
       list_avg(quantile_cont(total_pay, [0.7, 0.8])) AS fuzzy_q3,
       least(abs(fuzzy_q1 - quantile_cont(total_pay, 0.25)),
             abs(fuzzy_med - quantile_cont(total_pay, 0.5)),
             abs(fuzzy_q3 - quantile_cont(total_pay, 0.75))) <= 0.001 AS equals_true_quartile
FROM paid
WHERE category IS NOT NULL
GROUP BY dimension, category
HAVING number_individuals >= 10
