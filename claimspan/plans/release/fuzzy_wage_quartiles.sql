-- with: accepted_wages
SELECT quarter, count(earnings) AS number_individuals,
       list_avg(quantile_cont(earnings, [0.2, 0.3])) AS fuzzy_q1,
       list_avg(quantile_cont(earnings, [0.45, 0.55])) AS fuzzy_med,
       list_avg(quantile_cont(earnings, [0.7, 0.8])) AS fuzzy_q3
FROM (SELECT quarter, sum(wage)::DOUBLE AS earnings FROM accepted_wages GROUP BY quarter, ssn)
GROUP BY quarter
HAVING number_individuals >= 10
