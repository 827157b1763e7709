-- with: repaired_claims
WITH spells AS (
    SELECT horizon, cohort, (count(*) >= horizon)::INT AS label
    FROM (SELECT *, unnest([6, 13]) AS horizon FROM repaired_claims)
    WHERE days_since_entry < 7 * horizon
    GROUP BY horizon, cohort, ssn_id
)
SELECT horizon, cohort, label, count(*) AS freq,
       (sum(freq) OVER (PARTITION BY horizon, cohort))::BIGINT AS cohort_pop,
       round_even(1000 * freq / cohort_pop, 0) / 1000 AS share
FROM spells
GROUP BY horizon, cohort, label
