-- with: regional_cross_section_report, regional_exit_report
WITH peaks AS (
    SELECT region, first(week_end_date ORDER BY claimant_count DESC, week_end_date) AS week_end_date
    FROM regional_cross_section_report
    WHERE level = 'region'
    GROUP BY region
),
largest AS (
    SELECT *,
           (row_number() OVER (PARTITION BY region ORDER BY claimant_count DESC, educ_recode))::INT
               AS place
    FROM regional_cross_section_report
    JOIN peaks USING (region, week_end_date)
    WHERE level = 'education'
    QUALIFY place <= 5
),
largest_cohorts AS (
    SELECT region, educ_recode,
           (row_number() OVER (PARTITION BY region ORDER BY claimant_count DESC, educ_recode))::INT
               AS place
    FROM regional_exit_report
    WHERE level = 'education' AND week_number = 1
    QUALIFY place <= 5
),
complete AS (FROM regional_cross_section_report QUALIFY week_end_date < max(week_end_date) OVER ())
SELECT 'region_trend' AS chart, region, educ_recode, week_end_date, NULL::INT AS week_number,
       NULL::INT AS education_rank, claimant_count::DOUBLE AS value
FROM complete WHERE level = 'region'
UNION ALL
SELECT 'region_peak_bars', region, educ_recode, week_end_date, NULL, place, claimant_count
FROM largest
UNION ALL
SELECT 'education_trends', region, educ_recode, c.week_end_date, NULL, place, c.claimant_count
FROM complete c JOIN largest USING (region, educ_recode)
UNION ALL
SELECT 'region_attrition', region, NULL, NULL, week_number, NULL, stay_pct
FROM regional_exit_report WHERE level = 'region' AND week_number <= 30
UNION ALL
SELECT 'education_attrition', region, educ_recode, NULL, week_number, place, stay_pct
FROM regional_exit_report JOIN largest_cohorts USING (region, educ_recode) WHERE week_number <= 30
