-- with: annual_wages
SELECT ssn_id, week_end_date, byr_start_week, sub_program_type, program_type, claim_type,
       payment_type, birth_date, gender, race, ethnicity, disability, education, county_fips_code,
       naics_code, occupation_major_code AS occupation_code, weekly_benefit_amount, total_pay,
       wages_2019, DATE '2021-01-19' AS date_updated
FROM claim_weeks
LEFT JOIN annual_wages USING (ssn_id)
WHERE week_end_date >= DATE '2020-01-01'
