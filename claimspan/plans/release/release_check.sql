-- with: regular_claims
SELECT county_fips_code, count(*) AS points, count(*) FILTER (people < 10) AS failing_points,
       min(people) AS min_count, min(week_end_date) FILTER (people < 10) AS first_failing_week,
       min(people) >= 10 AS passes
FROM (
    SELECT county_fips_code, week_end_date, count(DISTINCT ssn_id) AS people
    FROM regular_claims
    WHERE week_end_date < (SELECT max(week_end_date) FROM regular_claims)
    GROUP BY county_fips_code, week_end_date
)
GROUP BY county_fips_code
