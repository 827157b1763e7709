-- The home state's spending rows that have a real date.
SELECT right(county_fips::VARCHAR, 3) AS county_fips_code,
       try(make_date(year, month, day)) AS spent_on, spend_all
FROM county_spending
WHERE county_fips BETWEEN 17000 AND 17999 AND year BETWEEN 1 AND 9999 AND spent_on IS NOT NULL
