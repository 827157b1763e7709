-- with: regular_claims
SELECT ssn_id, week_end_date, byr_start_week, sub_program_type, program_type, claim_type,
       birth_date, gender, race, ethnicity, disability, education, county_fips_code, naics_code,
       occupation_major_code AS occupation_code, total_pay, region
FROM regular_claims
