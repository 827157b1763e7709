-- with: regular_claims
SELECT week_end_date, count(DISTINCT ssn_id) AS claimant_count,
       week_end_date = DATE '2020-03-21' AS is_policy_week,
       row_number() OVER (ORDER BY claimant_count DESC, week_end_date) = 1 AS is_peak,
       week_end_date >= DATE '2020-03-14' AND (week_end_date - DATE '2020-03-14') % 14 = 0
           AS is_tick,
       strftime(week_end_date, '%b %d') AS week_label, format('{:,}', claimant_count) AS count_label
FROM regular_claims
WHERE week_end_date < (SELECT max(week_end_date) FROM regular_claims)
GROUP BY week_end_date
