-- Usable records with each number as int_<column> and each date as date_<column>.
-- with: dated_records
SELECT *,
       try_cast(
           regexp_extract(
               COLUMNS([
                   'gender', 'race', 'ethnic', 'claimant_disability', 'claimant_education_',
                   'sub_program_type', 'program_type', 'payment_type', 'certification_status',
                   'total_pay', 'weekly_benefit_amount', 'earned_income', 'max_benefit_amount',
                   'mba_balance'
               ]),
               '^ *[+-]?[0-9]+ *$'
           ) AS INT
       ) AS "int_\0",
       try_cast(
           regexp_extract(
               COLUMNS(['claimant_id_number', 'standard_occupation_code']), '^ *[+-]?[0-9]+ *$'
           ) AS BIGINT
       ) AS "int_\0",
       try_cast(regexp_extract(claim_type, '^[0-9]') AS INT) AS int_claim_type,
       CASE WHEN claimant_birth_date SIMILAR TO '[0-9]{8}' AND claimant_birth_date >= '0001'
            THEN try_strptime(claimant_birth_date, '%Y%m%d')::DATE END AS date_claimant_birth_date,
       CASE WHEN date_filed SIMILAR TO '[0-9]{8}' AND date_filed >= '0001'
            THEN try_strptime(date_filed, '%Y%m%d')::DATE END AS date_date_filed,
       year_end AS date_benefit_year_end, benefit_week AS date_week_end_date, batch AS date_week
FROM dated_records
WHERE is_usable
