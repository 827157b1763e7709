-- with: regular_claims
SELECT week_end_date, count(*) AS paid_count, quantile_cont(total_pay, 0.25) AS q1_pay,
       quantile_cont(total_pay, 0.5) AS median_pay, quantile_cont(total_pay, 0.75) AS q3_pay
FROM regular_claims
WHERE total_pay IS NOT NULL
GROUP BY week_end_date
