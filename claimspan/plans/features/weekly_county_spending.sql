-- with: daily_spending
SELECT county_fips_code, week_end_date,
       ((dayofyear(week_end_date - 3) - 1) // 7 + 1)::INT AS epi_week, count(*) AS row_count,
       CASE WHEN bool_and(spend_all IS NOT NULL)
            THEN if(abs(avg(spend_all)) <= 1e-12, 0, avg(spend_all)) END AS avg_spend
FROM (SELECT *, spent_on + (6 - dayofweek(spent_on))::INT AS week_end_date FROM daily_spending)
WHERE county_fips_code <> '187'
GROUP BY county_fips_code, week_end_date
