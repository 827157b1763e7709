-- with: state_peak
SELECT county_fips_code, week_end_date AS peak_week,
       (row_number() OVER (ORDER BY claimant_count DESC, county_fips_code))::INT AS peak_rank,
       claimant_count,
       format('{:.1f}%', round_even(1000 * claimant_count / state_count, 0) / 10) AS share_label
FROM (
    SELECT county_fips_code, week_end_date, count(DISTINCT ssn_id) AS claimant_count,
           sum(claimant_count) OVER () AS state_count
    FROM regular_claims
    WHERE week_end_date = (FROM state_peak)
    GROUP BY county_fips_code, week_end_date
)
WHERE county_fips_code IS NOT NULL
QUALIFY peak_rank <= 5
