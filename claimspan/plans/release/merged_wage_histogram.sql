-- with: annual_wages
WITH RECURSIVE bins AS (
    SELECT floor(wages_2019 / 1000)::BIGINT AS bin, count(*) AS size,
           row_number() OVER (ORDER BY bin) AS place
    FROM annual_wages
    WHERE wages_2019 IS NOT NULL
    GROUP BY bin
),
walk AS (
    SELECT place, bin, size, 1 AS bar, size AS held FROM bins WHERE place = 1
    UNION ALL
    SELECT b.place, b.bin, b.size, bar + (held >= 10)::INT, if(held >= 10, 0, held) + b.size
    FROM walk w
    JOIN bins b ON b.place = w.place + 1
)
SELECT least(bar, (SELECT max(bar) FROM walk WHERE held >= 10)) AS bar_number,
       1000 * min(bin) AS lower_edge, 1000 * (max(bin) + 1) AS upper_edge,
       sum(size)::BIGINT AS people
FROM walk
GROUP BY bar_number
HAVING people >= 10
