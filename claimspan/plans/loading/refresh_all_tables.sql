-- with: merged_panel, annual_wages
SELECT week_end_date, count(*) AS claimant_count, count(*) FILTER (action <> 'kept') AS loaded_rows,
       count(wages_2019) AS with_wages, sum(total_pay)::BIGINT AS pay_sum,
       sum(wages_2019)::DECIMAL(28, 2) AS wages_sum
FROM merged_panel
LEFT JOIN annual_wages USING (ssn)
WHERE week_end_date >= DATE '2020-01-01'
GROUP BY week_end_date
