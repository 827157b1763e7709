-- with: state_peak
WITH counts AS (
    SELECT county_fips_code AS fips, count(DISTINCT ssn_id) AS claimant_count
    FROM regular_claims
    WHERE week_end_date = (FROM state_peak)
    GROUP BY county_fips_code
)
SELECT fips AS county_fips_code, (FROM state_peak) AS peak_week, labor_force AS labor_force_2019,
       claimant_count,
       if(claimant_count IS NULL OR labor_force IS NULL, 0, claimant_count / nullif(labor_force, 0))
           AS claimant_rate,
       name,
       if(isfinite(try_cast(intptlat AS DOUBLE)), try_cast(intptlat AS DOUBLE), NULL) AS lat,
       if(isfinite(try_cast(intptlon AS DOUBLE)), try_cast(intptlon AS DOUBLE), NULL) AS lon,
       geometry
FROM county_labor
LEFT JOIN counts USING (fips)
LEFT JOIN county_areas ON statefp = '17' AND countyfp = fips
WHERE year = 2019
