-- The exit curves of every breakdown that a job reports. A curve is named by a list of texts.
-- with: new_claims, subgroup_claims
WITH spring AS (FROM new_claims WHERE cohort = 'cohort1'),
subgroups AS (
    FROM subgroup_claims
    WHERE claim_type = 1 AND byr_start_week IN (DATE '2020-03-28', DATE '2020-04-04')
),
members AS (
    SELECT 'state' AS breakdown, []::VARCHAR[] AS curve, ssn_id, week_number FROM spring
    UNION ALL
    SELECT 'industry', [naics_maj_code_rv], ssn_id, week_number FROM spring WHERE classified
    UNION ALL
    SELECT 'region', [region], ssn_id, week_number FROM spring WHERE region IS NOT NULL
    UNION ALL
    SELECT 'education', [region, educ_recode], ssn_id, week_number
    FROM spring WHERE region IS NOT NULL
    UNION ALL
    SELECT 'subgroup', [dimension, category], ssn_id, week_number FROM subgroups
    UNION ALL
    SELECT 'regional_subgroup', [region, dimension, category], ssn_id, week_number
    FROM subgroups WHERE region IS NOT NULL
    UNION ALL
    SELECT 'entry_week', [byr_start_week::VARCHAR], ssn_id, week_number FROM new_claims
),
populations AS (
    SELECT breakdown, curve, count(DISTINCT ssn_id) AS cohort_start_pop FROM members GROUP BY ALL
)
SELECT breakdown, curve, week_number,
       if(week_number = 1, cohort_start_pop, count(DISTINCT ssn_id)) AS claimant_count,
       cohort_start_pop, claimant_count / cohort_start_pop AS stay_pct, 1 - stay_pct AS exit_pct
FROM members
JOIN populations USING (breakdown, curve)
WHERE week_number >= 1
GROUP BY breakdown, curve, week_number, cohort_start_pop
