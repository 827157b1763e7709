-- Feature rows built from three sets of claims: those of all counties, those of counties with
-- spending figures, and the latter again within each region.
-- with: new_claims, spending_lags
WITH covered AS (FROM new_claims SEMI JOIN spending_lags USING (county_fips_code, cohort)),
scoped AS (
    SELECT 'all' AS scope, '' AS area, * FROM new_claims WHERE cohort <> 'other'
    UNION ALL
    SELECT 'covered', '', * FROM covered
    UNION ALL
    SELECT 'region', region, * FROM covered WHERE region IS NOT NULL
),
kept AS (
    SELECT *, min(byr_start_week) OVER (PARTITION BY scope, area, ssn_id, cohort) AS entry
    FROM scoped
    QUALIFY week_end_date - entry < 91
)
SELECT scope, area, county_fips_code, (count(*) OVER spell >= 13)::INT AS label, ssn_id, cohort,
       entry AS byr_start_week, gender_label AS gender, race_label AS race,
       ethnicity_label AS ethnicity, disability_label AS disability,
       CASE WHEN education BETWEEN 1 AND 13 THEN 'Less_than_HS'
            WHEN education BETWEEN 14 AND 18 THEN 'HS_graduate_or_some_college'
            WHEN education BETWEEN 19 AND 20 THEN 'Associate'
            WHEN education BETWEEN 21 AND 22 THEN 'Bachelor'
            WHEN education >= 23 THEN 'Master_or_higher'
            ELSE 'Other' END AS education,
       coalesce(naics_maj_code_rv, 'Unknown') AS naics_maj_code_rv,
       coalesce(occupation_major_code, 'Unknown') AS occupation_code,
       CASE WHEN birth_date IS NOT NULL
            THEN greatest(trunc((entry - birth_date) / 365.25::DOUBLE)::INT, 14) END AS age,
       if(bool_and(total_pay IS NOT NULL) OVER spell, avg(total_pay) OVER spell, NULL)
           AS avg_total_pay
FROM kept
WINDOW spell AS (PARTITION BY scope, area, ssn_id, cohort)
QUALIFY week_end_date = min(week_end_date) OVER spell
