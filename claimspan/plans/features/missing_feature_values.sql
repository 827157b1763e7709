-- with: imputed_features
WITH missing AS (
    SELECT count(*) AS row_count, count(*) - count(known_wages) AS unknown_wages,
           count(*) - count(COLUMNS(* EXCLUDE (
               scope, area, county_fips_code, label, ssn_id, cohort, byr_start_week, known_wages
           ))) AS "\0"
    FROM imputed_features
    WHERE scope = 'covered'
)
SELECT name AS feature, row_count, if(name = 'wages_2019', unknown_wages, value) AS missing_before,
       value AS missing_after
FROM (UNPIVOT missing ON COLUMNS(* EXCLUDE (row_count, unknown_wages)))
