-- with: chart_tables, fuzzy_median_pay, masked_county_rates
SELECT *
FROM (
    SELECT 'industry_counts' AS export_name, naics_maj_code_rv AS cell,
           claimant_count::DOUBLE AS value, claimant_count AS people
    FROM cross_section_report
    WHERE naics_maj_code_rv IS NOT NULL AND week_end_date = (FROM state_peak)
    UNION ALL
    SELECT chart, naics_maj_code_rv || '|' || week_end_date, value, value::BIGINT
    FROM chart_tables
    WHERE chart = 'industry_trends'
    UNION ALL
    SELECT 'fuzzy_median', week_end_date::VARCHAR, fuzzy_med, number_individuals
    FROM fuzzy_median_pay
    UNION ALL
    SELECT 'exit_rates', week_number::VARCHAR, exit_pct, claimant_count
    FROM cohort_exit_report
    WHERE level = 'state' AND cohort_start_pop - claimant_count NOT BETWEEN 1 AND 9
    UNION ALL
    SELECT 'county_rates', county_fips_code, claimant_rate, claimant_count FROM masked_county_rates
)
WHERE people >= 10 AND value IS NOT NULL
