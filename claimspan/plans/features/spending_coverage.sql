-- with: daily_spending
SELECT county_fips_code, count(spent_on) AS row_count, count(DISTINCT spent_on) AS days_reported,
       count(DISTINCT spent_on) FILTER (spend_all IS NOT NULL) AS days_with_value,
       (SELECT count(DISTINCT spent_on) FROM daily_spending) - count(DISTINCT spent_on)
           AS days_absent,
       count(DISTINCT ssn_id) AS claimants
FROM (FROM daily_spending UNION ALL BY NAME SELECT county_fips_code, ssn_id FROM claim_weeks)
WHERE county_fips_code IS NOT NULL
GROUP BY county_fips_code
