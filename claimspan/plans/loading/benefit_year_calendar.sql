-- with: dated_records
SELECT DISTINCT ssn, benefit_week AS week_end_date, year_end AS byr_end_date,
       (year_end - INTERVAL 1 YEAR)::DATE + 1 AS byr_start_date,
       byr_start_date + (7 - (dayofweek(byr_start_date) + 1) % 7)::INT AS byr_start_week,
       trunc((benefit_week - byr_start_week) / 7)::INT + 1 AS byr_sequence
FROM dated_records
WHERE has_person_week AND year_end IS NOT NULL
