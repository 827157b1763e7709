-- with: accepted_wages
SELECT quarter, size_band, count(*) AS employer_count,
       list_avg(quantile_cont(payroll, [0.45, 0.55])) AS fuzzy_payroll
FROM (
    SELECT quarter, sum(wage)::DOUBLE AS payroll, count(DISTINCT ssn) AS size,
           CASE WHEN size < 10 THEN '1-9' WHEN size < 100 THEN '10-99' ELSE '100+' END AS size_band
    FROM accepted_wages
    WHERE wage IS NOT NULL
    GROUP BY quarter, empr_no
)
GROUP BY quarter, size_band
HAVING employer_count >= 10
