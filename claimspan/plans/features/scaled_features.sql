-- with: imputed_features
SELECT scope, area, ssn_id, cohort, label, byr_start_week, gender, race, ethnicity, disability,
       education, naics_maj_code_rv, occupation_code,
       CASE WHEN max(COLUMNS('^(age|avg_.*|wages_2019)$')) OVER peers
                 - min(COLUMNS('^(age|avg_.*|wages_2019)$')) OVER peers >= 1e-9
            THEN (COLUMNS('^(age|avg_.*|wages_2019)$')
                  - avg(COLUMNS('^(age|avg_.*|wages_2019)$')) OVER peers)
                 / stddev_samp(COLUMNS('^(age|avg_.*|wages_2019)$')) OVER peers
            END AS "\1_scaled"
FROM imputed_features
WINDOW peers AS (PARTITION BY scope, area, cohort)
