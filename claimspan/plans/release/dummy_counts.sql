-- with: build_model_table
WITH levels AS (
    UNPIVOT (
        SELECT * REPLACE (label::VARCHAR AS label), if(cohort = 'cohort1', 'train', 'test') AS split
        FROM build_model_table
    )
    ON gender, race, ethnicity, disability, education, naics_maj_code_rv, occupation_code, label
)
SELECT split, name AS variable, level, count(*) FILTER (value = level) AS ones,
       count(*) FILTER (value <> level) AS zeros, ones >= 10 AND zeros >= 10 AS releasable
FROM levels
JOIN (SELECT DISTINCT name, value AS level FROM levels) USING (name)
GROUP BY split, name, level
