-- with: dated_records
SELECT source, week_end_date, sum(copies)::BIGINT AS row_count, count(*) AS person_count,
       count(*) FILTER (copies > 1) AS repeated_people, max(copies) = 1 AS uniq_check
FROM (
    SELECT 'panel' AS source, week_end_date, count(*) AS copies
    FROM claim_weeks
    GROUP BY week_end_date, ssn_id
    UNION ALL
    SELECT 'feed', benefit_week, count(*)
    FROM dated_records
    WHERE has_person_week
    GROUP BY benefit_week, ssn
)
GROUP BY source, week_end_date
