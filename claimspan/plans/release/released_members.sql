-- The people behind every number of the export request.
-- with: release_package, new_claims
SELECT export_name, cell, ssn_id
FROM (
    SELECT 'industry_counts' AS export_name, naics_maj_code_rv AS cell, ssn_id
    FROM regular_claims
    WHERE classified AND week_end_date = (FROM state_peak)
    UNION
    SELECT 'industry_trends', naics_maj_code_rv || '|' || week_end_date, ssn_id
    FROM regular_claims
    WHERE classified
    UNION
    SELECT 'fuzzy_median', week_end_date::VARCHAR, ssn_id
    FROM regular_claims
    WHERE total_pay IS NOT NULL
    UNION
    SELECT 'exit_rates', unnest([1, week_number])::VARCHAR, ssn_id
    FROM new_claims
    WHERE cohort = 'cohort1'
    UNION
    SELECT 'county_rates', county_fips_code, ssn_id
    FROM regular_claims
    WHERE week_end_date = (FROM state_peak)
)
SEMI JOIN release_package USING (export_name, cell)
