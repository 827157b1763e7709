-- Every panel row with its region, industry group, age, week since entry and subgroup labels.
SELECT c.*, r.region, g.naics_maj_code_rv,
       coalesce(c.naics_code[:2] NOT IN ('0', '00', '99'), true) AS classified,
       trunc((week_end_date - byr_start_week) / 7)::INT + 1 AS week_number,
       trunc((byr_start_week - birth_date) / 365.25::DOUBLE)::INT AS age,
       CASE WHEN age BETWEEN 14 AND 24 THEN '14-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
            WHEN age BETWEEN 55 AND 64 THEN '55-64' WHEN age BETWEEN 65 AND 99 THEN '65-99'
            END AS age_band,
       CASE gender WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Unknown' END AS gender_label,
       CASE WHEN race = 1 THEN 'White' WHEN race = 2 THEN 'African_American'
            WHEN race IN (3, 4, 6) THEN 'Other_race' ELSE 'Unknown' END AS race_label,
       CASE ethnicity WHEN 1 THEN 'Hispanic' WHEN 2 THEN 'Not_Hispanic' ELSE 'Unknown' END
           AS ethnicity_label,
       CASE disability WHEN 1 THEN 'Disabled' WHEN 2 THEN 'Not_Disabled' ELSE 'Unknown' END
           AS disability_label,
       CASE WHEN education BETWEEN 1 AND 13 THEN 'Less than HS graduate'
            WHEN education BETWEEN 14 AND 18 THEN 'HS graduate to some college'
            WHEN education BETWEEN 19 AND 20 THEN 'Associate''s degree'
            WHEN education BETWEEN 21 AND 22 THEN 'Bachelor''s degree'
            WHEN education >= 23 THEN 'Master''s degree or higher'
            ELSE 'Other' END AS educ_recode
FROM claim_weeks c
LEFT JOIN county_regions r ON r.fips::VARCHAR = '17' || c.county_fips_code
LEFT JOIN industry_groups g ON g.naics_maj_code = c.naics_code[:2]
