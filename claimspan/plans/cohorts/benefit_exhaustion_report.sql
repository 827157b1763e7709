-- with: claimant_features, spell_labels
WITH members AS (
    SELECT ssn_id, naics_maj_code_rv, f.byr_start_week AS entry, label
    FROM claimant_features f
    JOIN spell_labels USING (ssn_id, cohort)
    WHERE cohort = 'cohort1'
),
followed AS (
    SELECT ssn_id, week_end_date, entry, last_payment_indicator, earned_income
    FROM members
    JOIN claim_weeks USING (ssn_id)
    WHERE program_type = 1 AND sub_program_type = 1 AND week_end_date >= entry
),
finals AS (
    SELECT ssn_id, min(week_end_date) AS paid_on, (paid_on - entry) // 7 + 1 AS final_week
    FROM followed
    WHERE last_payment_indicator = 1
    GROUP BY ssn_id, entry
),
outcomes AS (
    SELECT unnest(['state', 'industry', 'label']) AS dimension,
           unnest(['all', naics_maj_code_rv, label::VARCHAR]) AS category,
           final_week,
           EXISTS (
               FROM followed f
               WHERE f.ssn_id = m.ssn_id AND earned_income > 0 AND week_end_date <= paid_on
           ) AS earned
    FROM members m
    LEFT JOIN finals USING (ssn_id)
)
SELECT dimension, category, count(*) AS people, count(final_week) AS exhausted,
       exhausted / people AS exhaustion_rate, avg(final_week) AS mean_final_week,
       count(*) FILTER (final_week > 26) AS exhausted_late,
       count(*) FILTER (final_week > 26 AND earned) AS late_with_earnings
FROM outcomes
GROUP BY dimension, category
