-- with: scoped_features, annual_wages
SELECT f.*, avg_spend_1, avg_spend_4, avg_spend_8, wages_2019 AS known_wages,
       coalesce(wages_2019::DOUBLE, avg(wages_2019) OVER (PARTITION BY scope, area, education))
           AS wages_2019
FROM scoped_features f
JOIN spending_lags USING (county_fips_code, cohort)
LEFT JOIN annual_wages USING (ssn_id)
WHERE scope <> 'all'
