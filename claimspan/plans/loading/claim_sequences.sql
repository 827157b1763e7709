SELECT ssn_id, week_end_date,
       (row_number() OVER (
           PARTITION BY ssn_id, certification_week ORDER BY week_end_date DESC
       ))::INT AS certification_order,
       (row_number() OVER (PARTITION BY ssn_id, date_filed ORDER BY week_end_date))::INT
           AS claim_sequence,
       trunc((week_end_date - byr_start_week) / 7)::INT + 1 AS byr_sequence
FROM claim_weeks
