-- with: typed_records
SELECT int_claimant_id_number AS id_number, ssn, benefit_week AS week_end_date,
       date_claimant_birth_date AS birth_date, int_gender AS gender, int_race AS race,
       int_ethnic AS ethnicity, int_claimant_disability AS disability,
       int_claimant_education_ AS education, (veteran_status = 'Y')::INT AS veteran_status,
       lpad(claimant_county_resident, 3, '0') AS county_fips_code, claimant_state[:2] AS state,
       city[:20] AS city, zip_code[:10] AS zip_code, industry[:6] AS naics_code,
       int_standard_occupation_code AS system_occ_code,
       last_employer_name[:50] AS last_employer_name,
       last_employer_account_number[:8] AS last_employer_account_number,
       date_date_filed AS date_filed, year_end AS benefit_year_end,
       int_sub_program_type AS sub_program_type, int_program_type AS program_type,
       int_claim_type AS claim_type, int_payment_type AS payment_type,
       int_certification_status AS certification_status, pay AS total_pay,
       int_weekly_benefit_amount AS weekly_benefit_amount, int_earned_income AS earned_income,
       int_max_benefit_amount AS max_benefit_amount, int_mba_balance AS mba_balance,
       batch AS certification_week, (last_payment_indicator = 'Y')::INT AS last_payment_indicator
FROM typed_records
