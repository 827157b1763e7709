-- with: ranked_records
SELECT ssn, benefit_week AS week_end_date, batch AS certification_week, pay AS total_pay, industry,
       last_employer_name, count(*) OVER versions AS record_count,
       min(batch) OVER versions AS first_certified
FROM ranked_records
WINDOW versions AS (PARTITION BY ssn, benefit_week)
QUALIFY precedence = min(precedence) OVER versions
