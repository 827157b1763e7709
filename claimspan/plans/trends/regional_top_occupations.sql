-- with: regular_claims
WITH peaks AS (
    SELECT region, week_end_date
    FROM regular_claims
    GROUP BY region, week_end_date
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, week_end_date) = 1
),
counts AS (
    SELECT region, occupation_major_code, week_end_date, count(DISTINCT ssn_id) AS claimant_count
    FROM regular_claims
    WHERE occupation_major_code IS NOT NULL
    GROUP BY ALL
),
leaders AS (
    SELECT region, occupation_major_code, week_end_date AS peak_week,
           (row_number() OVER (
               PARTITION BY region ORDER BY claimant_count DESC, occupation_major_code
           ))::INT AS peak_rank
    FROM counts
    JOIN peaks USING (region, week_end_date)
)
SELECT region, occupation_major_code, week_end_date, peak_week, peak_rank, claimant_count
FROM counts
JOIN leaders USING (region, occupation_major_code)
WHERE peak_rank <= 5 AND week_end_date < (SELECT max(week_end_date) FROM regular_claims)
