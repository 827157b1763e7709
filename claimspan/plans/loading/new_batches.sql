-- with: dated_records
SELECT batch AS certification_week, feed_rows, stored_rows, stored_rows = 0 AS is_new,
       if(stored_rows = 0, dated_rows, 0) AS new_rows
FROM (
    SELECT batch, count(*) AS feed_rows,
           count(*) FILTER (week_end_date <> '19691231') AS dated_rows,
           (SELECT count(*) FROM claim_weeks WHERE certification_week = batch) AS stored_rows
    FROM dated_records
    WHERE batch IS NOT NULL
    GROUP BY batch
)
