-- with: claimant_features
WITH levels AS (
    UNPIVOT claimant_features
    ON gender, race, ethnicity, disability, education, naics_maj_code_rv, occupation_code
),
learned AS (
    SELECT name, value, value > min(value) OVER (PARTITION BY name) AS has_dummy
    FROM (SELECT DISTINCT name, value FROM levels WHERE cohort = 'cohort1')
)
SELECT ssn_id, if(cohort = 'cohort1', 'train', 'test') AS split,
       coalesce(list_sort(list(name || '=' || value) FILTER (has_dummy)), []) AS ones,
       (count(*) FILTER (has_dummy IS NULL))::INT AS unseen_levels,
       (SELECT count(*)::INT FROM learned WHERE has_dummy) AS dummy_total
FROM levels
LEFT JOIN learned USING (name, value)
GROUP BY ssn_id, cohort
