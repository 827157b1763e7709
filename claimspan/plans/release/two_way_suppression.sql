-- Each recursion step holds all cells, and the steps end when one hides nothing.
-- with: regular_claims
WITH RECURSIVE steps AS (
    SELECT 0 AS step, week_end_date, region, naics_maj_code_rv AS code,
           count(DISTINCT ssn_id) AS people, if(people < 10, 0, NULL) AS hidden
    FROM regular_claims
    WHERE classified AND region IS NOT NULL
    GROUP BY week_end_date, region, naics_maj_code_rv
    UNION ALL
    SELECT step + 1, week_end_date, region, code, people,
           CASE WHEN hidden IS NOT NULL THEN hidden
                WHEN count(hidden) OVER across = 1 AND row_number() OVER (
                    across ORDER BY hidden IS NOT NULL, people, code NULLS LAST
                ) = 1 THEN step + 1
                WHEN count(hidden) OVER down = 1 AND row_number() OVER (
                    down ORDER BY hidden IS NOT NULL, people, region
                ) = 1 THEN step + 1 END
    FROM steps
    WINDOW across AS (PARTITION BY week_end_date, region),
           down AS (PARTITION BY week_end_date, code)
    QUALIFY max(hidden) OVER () = step
)
SELECT week_end_date, region, code AS naics_maj_code_rv, min(hidden) AS hidden_round,
       if(hidden_round IS NULL, people, NULL) AS claimant_count
FROM steps
GROUP BY week_end_date, region, code, people
