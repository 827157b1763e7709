-- with: state_peak, cross_section_report, cohort_exit_report
WITH largest AS (
    SELECT *, (row_number() OVER (ORDER BY claimant_count DESC, naics_maj_code_rv))::INT AS place
    FROM cross_section_report
    WHERE naics_maj_code_rv IS NOT NULL AND week_end_date = (FROM state_peak)
    QUALIFY place <= 5
),
largest_cohorts AS (
    SELECT naics_maj_code_rv,
           (row_number() OVER (ORDER BY claimant_count DESC, naics_maj_code_rv))::INT AS place
    FROM cohort_exit_report
    WHERE naics_maj_code_rv IS NOT NULL AND week_number = 1
    QUALIFY place <= 5
),
complete AS (
    FROM cross_section_report WHERE week_end_date < (SELECT max(week_end_date) FROM regular_claims)
)
SELECT 'state_trend' AS chart, naics_maj_code_rv, week_end_date, NULL::INT AS week_number,
       NULL::INT AS industry_rank, claimant_count::DOUBLE AS value
FROM complete WHERE level = 'state'
UNION ALL
SELECT 'peak_bars', naics_maj_code_rv, week_end_date, NULL, place, claimant_count FROM largest
UNION ALL
SELECT 'industry_trends', naics_maj_code_rv, c.week_end_date, NULL, place, c.claimant_count
FROM complete c JOIN largest USING (naics_maj_code_rv)
UNION ALL
SELECT 'state_attrition', NULL, NULL, week_number, NULL, stay_pct
FROM cohort_exit_report WHERE level = 'state' AND week_number <= 30
UNION ALL
SELECT 'industry_attrition', naics_maj_code_rv, NULL, week_number, place, stay_pct
FROM cohort_exit_report JOIN largest_cohorts USING (naics_maj_code_rv) WHERE week_number <= 30
