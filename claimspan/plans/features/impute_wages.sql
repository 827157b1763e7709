-- with: claimant_features, annual_wages
SELECT ssn_id, cohort, education, wages_2019 IS NULL AS imputed,
       coalesce(wages_2019::DOUBLE, avg(wages_2019) OVER peers) AS wages_pooled,
       coalesce(wages_2019::DOUBLE, avg(wages_2019) FILTER (cohort = 'cohort1') OVER peers)
           AS wages_train_only
FROM claimant_features
LEFT JOIN annual_wages USING (ssn_id)
WINDOW peers AS (PARTITION BY education)
