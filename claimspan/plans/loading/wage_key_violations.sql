SELECT quarter, ssn, empr_no,
       if(coalesce(ssn <> '' AND empr_no <> '', false), 'conflict', 'missing_key') AS violation,
       count(*) AS row_count, count(DISTINCT coalesce(wage::VARCHAR, 'none')) AS distinct_wages,
       min(wage) AS min_wage, max(wage) AS max_wage
FROM wage_feed
WHERE year = 2019 AND quarter = file_quarter
GROUP BY quarter, ssn, empr_no
HAVING violation = 'missing_key' OR distinct_wages > 1
