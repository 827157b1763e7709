-- with: regular_claims
SELECT county_fips_code, if(people < 10, 'Combined', occupation) AS occupation_group,
       count(DISTINCT occupation) AS codes_merged,
       if(count(DISTINCT ssn_id) >= 10, count(DISTINCT ssn_id), NULL) AS claimant_count
FROM (
    SELECT county_fips_code, ssn_id, coalesce(occupation_major_code, 'Unknown') AS occupation,
           count(DISTINCT ssn_id) OVER (PARTITION BY county_fips_code, occupation) AS people
    FROM regular_claims
    WHERE county_fips_code IS NOT NULL
)
GROUP BY county_fips_code, occupation_group
