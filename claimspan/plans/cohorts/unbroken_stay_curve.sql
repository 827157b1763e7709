-- with: repaired_claims
WITH people AS (
    SELECT cohort, list(repaired_week_number) AS claimed
    FROM repaired_claims
    GROUP BY cohort, ssn_id
)
SELECT cohort, week::INT AS week_number, count(*) AS cohort_start_pop,
       count(*) FILTER (list_has_all(claimed, range(1, week + 1))) AS stayers,
       count(*) FILTER (list_has_all(claimed, range(1, week)) AND week NOT IN claimed)
           AS first_exits,
       stayers / cohort_start_pop AS stay_pct
FROM (SELECT *, unnest(range(1, 27)) AS week FROM people)
GROUP BY cohort, week
