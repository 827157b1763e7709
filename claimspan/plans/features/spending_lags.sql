-- with: weekly_county_spending
SELECT county_fips_code, cohort,
       max(avg_spend) FILTER (anchor - week_end_date = 7) AS avg_spend_1,
       max(avg_spend) FILTER (anchor - week_end_date = 28) AS avg_spend_4,
       max(avg_spend) FILTER (anchor - week_end_date = 56) AS avg_spend_8
FROM weekly_county_spending
JOIN (VALUES ('cohort1', DATE '2020-03-28'), ('cohort2', DATE '2020-06-27')) cohorts(cohort, anchor)
    ON anchor - week_end_date IN (7, 28, 56)
GROUP BY county_fips_code, cohort
