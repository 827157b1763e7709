-- with: dated_records
SELECT social_security_number, week_end_date, week,
       CASE WHEN coalesce(ssn, '') = '' THEN 'no_person'
            WHEN batch IS NULL THEN 'bad_batch'
            WHEN week_end_date = '19691231' THEN 'placeholder_week'
            ELSE 'bad_week' END AS reason,
       count(*) AS row_count
FROM dated_records
WHERE NOT is_usable
GROUP BY ALL
