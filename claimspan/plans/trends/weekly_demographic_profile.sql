-- with: subgroup_claims
SELECT week_end_date, dimension, category, count(DISTINCT ssn_id) AS claimant_count,
       claimant_count / sum(claimant_count) OVER (PARTITION BY week_end_date, dimension) AS share,
       if(bool_and(total_pay IS NOT NULL), avg(total_pay), NULL) AS avg_total_pay
FROM subgroup_claims
WHERE dimension IN ('gender', 'race', 'ethnicity', 'disability')
  AND week_end_date >= DATE '2020-03-07'
GROUP BY week_end_date, dimension, category
