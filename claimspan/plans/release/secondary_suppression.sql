-- with: cross_section_report
SELECT week_end_date, naics_maj_code_rv,
       CASE WHEN people < 10 THEN 'primary'
            WHEN count(*) FILTER (people < 10) OVER week = 1
                 AND row_number() OVER (week ORDER BY people, naics_maj_code_rv NULLS LAST) = 2
            THEN 'secondary'
            ELSE 'released' END AS status,
       if(status = 'released', people, NULL) AS claimant_count,
       if(sum(people) OVER week >= 10, sum(people) OVER week, NULL)::BIGINT AS week_total
FROM (SELECT * RENAME (claimant_count AS people) FROM cross_section_report WHERE level = 'industry')
WINDOW week AS (PARTITION BY week_end_date)
