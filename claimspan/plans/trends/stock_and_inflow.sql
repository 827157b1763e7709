-- with: regular_claims
SELECT c.week_end_date, count(*) AS stock,
       count(*) FILTER (c.claim_type = 1 AND c.byr_start_week = c.week_end_date) AS new_entrants,
       count(*) FILTER (c.week_end_date = c.first_week) AS first_seen,
       count(earlier.ssn_id) AS continuing,
       count(*) FILTER (c.week_end_date > c.first_week AND earlier.ssn_id IS NULL) AS returned,
       CASE WHEN c.week_end_date < (SELECT max(week_end_date) FROM regular_claims)
            THEN count(*) FILTER (later.ssn_id IS NULL) END AS leaving
FROM (SELECT *, min(week_end_date) OVER (PARTITION BY ssn_id) AS first_week FROM regular_claims) c
LEFT JOIN regular_claims earlier
    ON earlier.ssn_id = c.ssn_id AND earlier.week_end_date = c.week_end_date - 7
LEFT JOIN regular_claims later
    ON later.ssn_id = c.ssn_id AND later.week_end_date = c.week_end_date + 7
GROUP BY c.week_end_date
