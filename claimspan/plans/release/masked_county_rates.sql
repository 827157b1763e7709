-- with: county_rate_map
SELECT county_fips_code, labor_force_2019, coalesce(claimant_count, 0) < 10 AS masked,
       if(masked, NULL, claimant_count) AS claimant_count,
       if(masked, NULL, claimant_count / nullif(labor_force_2019, 0)) AS claimant_rate
FROM county_rate_map
