-- with: cross_section_report
WITH counts AS (
    SELECT *,
           (SELECT week_end_date FROM cross_section_report WHERE level = 'state'
            ORDER BY week_end_date DESC LIMIT 1 OFFSET 1) AS last_complete_week
    FROM cross_section_report
)
SELECT level, naics_maj_code_rv,
       first(week_end_date ORDER BY claimant_count DESC, week_end_date) AS peak_week,
       max(claimant_count) AS peak_count, last_complete_week,
       CASE WHEN last_complete_week IS NOT NULL
            THEN coalesce(max(claimant_count) FILTER (week_end_date = last_complete_week), 0)
            END AS last_count,
       1 - last_count / peak_count AS decline_pct
FROM counts
GROUP BY level, naics_maj_code_rv, last_complete_week
