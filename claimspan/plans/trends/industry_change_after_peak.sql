-- with: state_peak
SELECT naics_maj_code_rv, peak_week,
       (row_number() OVER (ORDER BY peak_count DESC, naics_maj_code_rv NULLS LAST))::INT
           AS peak_rank,
       peak_count, later_count, later_count - peak_count AS count_change,
       count_change / peak_count AS change_pct
FROM (
    SELECT naics_maj_code_rv, peak_week,
           count(DISTINCT ssn_id) FILTER (week_end_date = peak_week) AS peak_count,
           count(DISTINCT ssn_id) FILTER (week_end_date = peak_week + 28) AS later_count
    FROM (SELECT *, (FROM state_peak) AS peak_week FROM regular_claims WHERE classified)
    GROUP BY naics_maj_code_rv, peak_week
)
WHERE peak_count > 0
