-- with: regular_claims
SELECT sector AS naics_maj_code,
       CASE WHEN NOT classified THEN 'excluded'
            WHEN sector IN (SELECT naics_maj_code FROM industry_groups) THEN 'listed'
            ELSE 'unlisted' END AS status,
       count(*) AS row_count, count(DISTINCT ssn_id) AS person_count,
       count(DISTINCT naics_code) AS detailed_codes
FROM (SELECT *, naics_code[:2] AS sector FROM regular_claims WHERE naics_code IS NOT NULL)
GROUP BY sector, classified
