-- with: subgroup_claims
SELECT week_end_date, region, dimension, category, count(DISTINCT ssn_id) AS claimant_count,
       if(bool_and(total_pay IS NOT NULL), avg(total_pay), NULL) AS avg_total_pay
FROM subgroup_claims
WHERE region IS NOT NULL AND week_end_date >= DATE '2020-03-07'
GROUP BY ALL
