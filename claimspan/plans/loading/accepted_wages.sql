-- The rightly filed, keyed and undisputed wages of 2019, each once.
SELECT *
FROM (
    SELECT DISTINCT year, quarter, ssn, empr_no, wage
    FROM wage_feed
    WHERE year = 2019 AND quarter = file_quarter AND ssn <> '' AND empr_no <> ''
)
QUALIFY count(*) OVER (PARTITION BY quarter, ssn, empr_no) = 1
